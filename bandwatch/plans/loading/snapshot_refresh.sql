SELECT * FROM {{snapshot_upsert}} WHERE id IN (SELECT id FROM market_history)
