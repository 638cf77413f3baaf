SELECT symbol || '_' || run_date || '_' || condition AS alert_key, symbol, run_date, condition,
       'Alert: ' || symbol || ' ' || condition || ' threshold' AS subject, seq, pct
FROM {{checked_quotes}}
WHERE reasons = '' AND condition IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY symbol, run_date, condition)
