WITH winners AS {{feed_winners}},
snapshots AS (
  SELECT *, row_number() OVER (PARTITION BY inserted_at ORDER BY market_cap DESC NULLS LAST, symbol)::INT AS cap_rank
  FROM {{snapshot_rows}}
)
SELECT id, symbol, inserted_at, cap_rank, pct, min_t, max_t, condition, subject
FROM {{checked_snapshots}}
WHERE cap_rank <= 10 AND condition IS NOT NULL
