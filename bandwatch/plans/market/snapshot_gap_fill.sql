WITH calendar AS (
  SELECT symbol, unnest(generate_series(min(inserted_at), max(inserted_at), INTERVAL 1 DAY))::DATE AS market_day
  FROM market_history
  GROUP BY symbol
)
SELECT c.symbol, market_day, inserted_at AS source_day, current_price, market_cap,
       market_day <> inserted_at AS is_filled,
       (CASE WHEN is_filled THEN count(*) OVER (PARTITION BY id) - 1 ELSE 0 END)::INT AS gap_days
FROM calendar c ASOF JOIN market_history h ON h.symbol = c.symbol AND h.inserted_at <= c.market_day
