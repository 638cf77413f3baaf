-- The last valid listing record of each symbol and run date, as a snapshot row.
WITH records AS (SELECT * FROM {{listing_records}} WHERE NOT overflows),
winners AS (
  SELECT * FROM {{checked_records}}
  WHERE reasons = ''
  QUALIFY row_number() OVER (PARTITION BY symbol, run_date ORDER BY response_id DESC, pos DESC) = 1
)
SELECT * FROM {{snapshot_rows}}
