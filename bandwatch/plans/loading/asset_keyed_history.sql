WITH owned AS (
  SELECT id, stored.symbol, inserted_at, last_updated, count(DISTINCT quoted.asset_id) AS candidates,
         CASE WHEN count(DISTINCT quoted.asset_id) = 1 THEN min(quoted.asset_id) END AS asset_id
  FROM market_history AS stored
  LEFT JOIN (SELECT DISTINCT asset_id, symbol, name, image FROM market_feed) AS quoted
    ON stored.symbol = quoted.symbol AND (stored.name = quoted.name OR image_url = image)
  GROUP BY id, stored.symbol, inserted_at, last_updated
)
SELECT id, symbol, inserted_at, asset_id, candidates,
       CASE WHEN candidates = 0 THEN 'unknown' WHEN candidates > 1 THEN 'ambiguous'
            WHEN row_number() OVER (PARTITION BY asset_id, inserted_at ORDER BY last_updated DESC NULLS LAST, id) = 1
            THEN 'migrated' ELSE 'superseded' END AS status
FROM owned
