WITH calendar AS (
  SELECT unnest(generate_series(min(inserted_at), max(inserted_at), INTERVAL 1 DAY))::DATE AS missed_day
  FROM market_history
)
SELECT missed_day,
       (SELECT max(inserted_at) FROM market_history WHERE inserted_at < missed_day) AS previous_day,
       (SELECT min(inserted_at) FROM market_history WHERE inserted_at > missed_day) AS next_day
FROM calendar
WHERE missed_day NOT IN (SELECT inserted_at FROM market_history)
