WITH snapshots AS (
  SELECT * FROM {{listing_snapshots}}
  QUALIFY row_number() OVER (PARTITION BY inserted_at ORDER BY market_cap DESC NULLS LAST, symbol) <= 10
)
SELECT symbol, inserted_at AS run_date, market_cap, pct, condition, subject FROM {{checked_snapshots}}
