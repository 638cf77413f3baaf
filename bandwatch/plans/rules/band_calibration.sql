WITH changes AS (SELECT * FROM {{checked_history}} WHERE pct IS NOT NULL),
proposals AS (
  SELECT symbol, count(*) AS observed_days,
         list(pct ORDER BY pct)[(count(*) + 19) // 20] AS new_min,
         list(pct ORDER BY pct)[(19 * count(*) + 19) // 20] AS new_max
  FROM changes
  GROUP BY symbol
  HAVING count(*) >= 20
)
SELECT symbol, observed_days, new_min, new_max, count(*) FILTER (pct < new_min OR pct > new_max) AS new_alerts,
       CASE WHEN bool_or(has_rule) THEN count(condition) END AS old_alerts
FROM proposals JOIN changes USING (symbol)
GROUP BY symbol, observed_days, new_min, new_max
