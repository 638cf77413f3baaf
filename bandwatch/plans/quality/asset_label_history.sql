WITH marked AS (
  SELECT *, (symbol, name) IS DISTINCT FROM lag((symbol, name)) OVER (PARTITION BY asset_id ORDER BY seq) AS starts
  FROM (SELECT DISTINCT * FROM market_feed)
  WHERE asset_id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY asset_id ORDER BY seq) AS version_no FROM marked)
SELECT asset_id, version_no, symbol, name, arg_min(fetched_at, seq) AS valid_from,
       lead(arg_min(fetched_at, seq)) OVER (PARTITION BY asset_id ORDER BY version_no) AS valid_to, count(*) AS records
FROM numbered
GROUP BY asset_id, version_no, symbol, name
