-- The last valid feed record of each symbol and run date.
SELECT * FROM {{feed_records}}
WHERE reasons = ''
QUALIFY row_number() OVER (PARTITION BY symbol, run_date ORDER BY seq DESC) = 1
