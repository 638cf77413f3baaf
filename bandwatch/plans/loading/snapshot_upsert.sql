WITH batch AS {{feed_snapshots}}
SELECT * FROM batch UNION ALL SELECT * FROM market_history WHERE id NOT IN (SELECT id FROM batch)
