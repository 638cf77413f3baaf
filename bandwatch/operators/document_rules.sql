-- The rules of usable documents: the last one written for each symbol.
SELECT config_id, to_email, saved_at, recency, e.key AS symbol,
       try_cast((e.value -> 'min')::VARCHAR AS DOUBLE) AS min_t,
       try_cast((e.value -> 'max')::VARCHAR AS DOUBLE) AS max_t,
       count(*) OVER (PARTITION BY config_id, e.key) AS times_written
FROM {{usable_documents}} d, json_each(d.body, '$.thresholds') e
QUALIFY row_number() OVER (PARTITION BY config_id, e.key ORDER BY e.id DESC) = 1
