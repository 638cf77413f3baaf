WITH marked AS (
  SELECT *,
         (lag(inserted_at) OVER days, lag(condition) OVER days) IS DISTINCT FROM (inserted_at - 1, condition) AS starts
  FROM {{checked_history}}
  WHERE condition IS NOT NULL
  WINDOW days AS (PARTITION BY symbol ORDER BY inserted_at)
),
dated AS (
  SELECT *, max(inserted_at) FILTER (starts) OVER (PARTITION BY symbol ORDER BY inserted_at) AS first_day FROM marked
)
SELECT symbol, first_day, max(inserted_at) AS last_day, condition, count(*)::INT AS breach_days,
       CASE condition WHEN 'below' THEN min(pct) ELSE max(pct) END AS peak_pct,
       first(inserted_at ORDER BY CASE condition WHEN 'below' THEN pct ELSE -pct END, inserted_at) AS peak_day
FROM dated
GROUP BY symbol, first_day, condition
