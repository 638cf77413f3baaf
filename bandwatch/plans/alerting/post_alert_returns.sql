WITH returns AS (
  SELECT coalesce(a.condition, 'none') AS condition, (b.inserted_at - a.inserted_at)::INT AS horizon_days,
         100 * (b.current_price - a.current_price)::DOUBLE / a.current_price::DOUBLE AS gain
  FROM {{checked_history}} a JOIN market_history b ON a.symbol = b.symbol AND b.inserted_at - a.inserted_at IN (1, 7)
  WHERE a.current_price > 0 AND b.current_price > 0
)
SELECT condition, horizon_days, count(*) AS pairs,
       count(*) FILTER (gain > 0) AS rises, count(*) FILTER (gain < 0) AS falls,
       avg(gain) AS mean_return, median(gain) AS median_return
FROM returns
GROUP BY condition, horizon_days
