WITH RECURSIVE changes AS MATERIALIZED (
  SELECT symbol, inserted_at, price_change_percentage_24h AS pct,
         row_number() OVER (PARTITION BY symbol ORDER BY inserted_at) AS place
  FROM market_history
  WHERE price_change_percentage_24h IS NOT NULL
),
variances AS (
  SELECT symbol, 11::BIGINT AS place, avg(pct::DOUBLE ^ 2) AS v FROM changes WHERE place <= 10 GROUP BY symbol
  UNION ALL
  SELECT symbol, place + 1, 0.94 * v + 0.06 * least(abs(pct::DOUBLE), greatest(0.1, 3 * sqrt(v))) ^ 2
  FROM variances JOIN changes USING (symbol, place)
)
SELECT symbol, inserted_at, pct, greatest(0.1, 3 * sqrt(v)) AS half_width,
       CASE WHEN pct::DOUBLE < -half_width THEN 'below'
            WHEN pct::DOUBLE > half_width THEN 'above' ELSE 'inside' END AS condition
FROM variances JOIN changes USING (symbol, place)
