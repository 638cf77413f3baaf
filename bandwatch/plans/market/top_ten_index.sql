WITH days AS {{stored_days}},
baskets AS (
  SELECT * FROM market_history
  WHERE market_cap > 0 AND current_price > 0
  QUALIFY row_number() OVER (PARTITION BY inserted_at ORDER BY market_cap DESC, symbol) <= 10
),
steps AS (
  SELECT d.inserted_at, count(h.id)::INT AS members,
         coalesce(weighted_avg(h.current_price::DOUBLE / b.current_price::DOUBLE, b.market_cap::DOUBLE), 1) AS growth
  FROM days d
  LEFT JOIN baskets b ON b.inserted_at = d.previous_day
  LEFT JOIN market_history h ON h.inserted_at = d.inserted_at AND h.symbol = b.symbol AND h.current_price > 0
  GROUP BY d.inserted_at
)
SELECT *, 100 * product(growth) OVER (ORDER BY inserted_at) AS index_level FROM steps
