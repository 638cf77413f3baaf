SELECT symbol, run_date, count(*) AS records,
       count(*) FILTER (condition = 'below') AS below_records, count(*) FILTER (condition = 'above') AS above_records,
       min(seq) FILTER (condition IS NOT NULL) AS first_breach_seq, last(pct ORDER BY seq) AS final_pct
FROM {{checked_quotes}}
WHERE reasons = ''
GROUP BY symbol, run_date
HAVING count(condition) > 0 AND last(condition ORDER BY seq) IS NULL
