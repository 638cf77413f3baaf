WITH compared AS (
  SELECT to_email, id, pct, max(condition) FILTER (recency = 2) AS old_condition,
         max(condition) FILTER (recency = 1) AS new_condition
  FROM {{document_breaches}}
  GROUP BY to_email, id, pct
), edited AS (
  SELECT to_email, arg_min(config_id, recency) AS config_id FROM {{usable_documents}} GROUP BY to_email HAVING count(*) > 1
)
SELECT to_email, id, config_id, pct, old_condition, new_condition,
       CASE WHEN old_condition IS NULL THEN 'new' WHEN new_condition IS NULL THEN 'withdrawn' ELSE 'reversed' END AS effect
FROM compared JOIN edited USING (to_email)
WHERE old_condition IS DISTINCT FROM new_condition
