WITH largest AS (
  SELECT inserted_at AS ranked_on, symbol, cap_rank::INT AS cap_rank FROM {{market_cap_pages}} WHERE page_no = 1
),
days AS {{stored_days}}
SELECT inserted_at, symbol, previous_day,
       CASE WHEN min(ranked_on) = inserted_at THEN 'entered' ELSE 'left' END AS movement,
       min(cap_rank) AS cap_rank, symbol IN (SELECT symbol FROM alert_bands) AS has_rule
FROM days JOIN largest ON ranked_on IN (inserted_at, previous_day)
WHERE previous_day IS NOT NULL
GROUP BY inserted_at, symbol, previous_day
HAVING count(*) = 1
