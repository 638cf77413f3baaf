WITH polled AS (
  SELECT batch_id, symbol || '_' || run_date AS id, reasons,
         bool_and(reasons = '') OVER (PARTITION BY batch_id) AS committed
  FROM {{feed_records}}
),
marked AS (
  SELECT *, id IN (SELECT id FROM market_history)
            OR batch_id > min(batch_id) FILTER (committed) OVER (PARTITION BY id) AS was_stored
  FROM polled
)
SELECT batch_id, count(*) AS records, count(*) FILTER (reasons <> '') AS invalid_records, committed,
       count(DISTINCT id) FILTER (committed AND NOT was_stored) AS inserted,
       count(DISTINCT id) FILTER (committed AND was_stored) AS updated
FROM marked
GROUP BY batch_id, committed
