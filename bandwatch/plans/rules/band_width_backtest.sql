WITH widths AS (SELECT unnest([0.10, 0.50, 1, 2, 5, 10, 20, 50])::DECIMAL(18, 2) AS half_width),
alerts AS (
  SELECT half_width, symbol, inserted_at, price_change_percentage_24h AS pct,
         count(symbol) OVER (PARTITION BY half_width, inserted_at) AS day_alerts
  FROM widths LEFT JOIN market_history ON abs(price_change_percentage_24h) > half_width
)
SELECT half_width, (SELECT count(price_change_percentage_24h) FROM market_history) AS checked_rows,
       count(*) FILTER (pct < 0) AS below, count(*) FILTER (pct > 0) AS above,
       count(DISTINCT symbol) AS alerted_symbols,
       first(inserted_at ORDER BY day_alerts DESC, inserted_at) AS busiest_day, max(day_alerts) AS busiest_day_alerts
FROM alerts
GROUP BY half_width
