WITH prices AS (
  SELECT symbol, inserted_at, (current_price::DECIMAL(38, 2) * 100)::BIGINT AS cents,
         max(current_price::DECIMAL(38, 2) * 100) OVER (PARTITION BY symbol ORDER BY inserted_at)::BIGINT AS peak
  FROM market_history
  WHERE current_price > 0
),
troughs AS (SELECT * FROM prices QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY cents / peak, inserted_at) = 1)
SELECT symbol, 100 * ((peak - cents) / peak) AS drawdown_pct,
       (SELECT min(inserted_at) FROM prices p
        WHERE p.symbol = t.symbol AND t.cents < t.peak AND p.cents = t.peak) AS peak_day,
       CASE WHEN cents < peak THEN inserted_at END AS trough_day,
       (SELECT min(inserted_at) FROM prices p
        WHERE p.symbol = t.symbol AND t.cents < t.peak AND p.cents >= t.peak
          AND p.inserted_at > t.inserted_at) AS recovery_day
FROM troughs t
