WITH changes AS (
  SELECT *, price_change_percentage_24h::DOUBLE AS pct FROM market_history WHERE price_change_percentage_24h IS NOT NULL
),
market AS (
  SELECT inserted_at, sum(pct * market_cap) / sum(market_cap) AS move
  FROM changes
  WHERE market_cap > 0
  GROUP BY inserted_at
)
SELECT symbol, count(*) AS observed_days, regr_intercept(pct, move) AS alpha, regr_slope(pct, move) AS beta,
       regr_r2(pct, move) AS r_squared
FROM changes JOIN market USING (inserted_at)
GROUP BY symbol
HAVING count(*) >= 20 AND min(pct) < max(pct) AND min(move) < max(move)
