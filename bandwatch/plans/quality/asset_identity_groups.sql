WITH RECURSIVE labels AS (
  SELECT DISTINCT asset_id, symbol FROM market_feed WHERE asset_id IS NOT NULL AND symbol <> ''
),
reached AS (
  SELECT asset_id, asset_id AS other FROM labels
  UNION
  SELECT r.asset_id, b.asset_id
  FROM reached r JOIN labels a ON a.asset_id = r.other JOIN labels b ON b.symbol = a.symbol
),
members AS (SELECT asset_id, min(other) AS group_id FROM reached GROUP BY asset_id),
sizes AS (
  SELECT group_id, count(DISTINCT asset_id) AS group_assets, count(DISTINCT symbol) AS group_symbols
  FROM members JOIN labels USING (asset_id)
  GROUP BY group_id
)
SELECT asset_id, group_id, group_assets, group_symbols FROM members JOIN sizes USING (group_id)
