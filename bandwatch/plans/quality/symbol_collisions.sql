SELECT symbol, run_date, count(DISTINCT asset_id) AS assets, count(DISTINCT seq) AS records,
       first(asset_id ORDER BY seq DESC) AS last_asset_id,
       first(asset_id ORDER BY market_cap DESC NULLS LAST, seq DESC) AS largest_asset_id,
       last_asset_id <> largest_asset_id AS displaced
FROM market_feed
WHERE symbol IS NOT NULL AND asset_id IS NOT NULL
GROUP BY symbol, run_date
HAVING assets > 1
