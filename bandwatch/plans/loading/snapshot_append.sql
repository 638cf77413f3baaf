SELECT * FROM market_history UNION ALL SELECT * FROM {{feed_snapshots}} WHERE id NOT IN (SELECT id FROM market_history)
