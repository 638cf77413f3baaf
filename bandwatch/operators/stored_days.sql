-- Each stored day, with the nearest earlier one.
SELECT inserted_at, lag(inserted_at) OVER (ORDER BY inserted_at) AS previous_day
FROM market_history
GROUP BY inserted_at
