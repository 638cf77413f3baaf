WITH batch AS (
  SELECT * FROM {{listing_snapshots}}
  QUALIFY row_number() OVER (PARTITION BY inserted_at ORDER BY market_cap DESC NULLS LAST, symbol) <= 10
),
snapshots AS (SELECT * FROM batch UNION ALL SELECT * FROM market_history WHERE id NOT IN (SELECT id FROM batch))
SELECT id, symbol, inserted_at, current_price, market_cap, pct, condition, subject FROM {{checked_snapshots}}
