SELECT * FROM {{feed_snapshots}}
WHERE inserted_at = (SELECT max(run_date) FROM market_feed)
ORDER BY market_cap DESC NULLS LAST, symbol
LIMIT 10
