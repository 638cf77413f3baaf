WITH rules AS {{document_rules}},
earlier AS (
  SELECT to_email, recency - 1 AS recency, symbol, config_id AS old_id, min_t AS old_min, max_t AS old_max FROM rules
),
paired AS (
  SELECT to_email, recency, symbol, old_min, old_max, min_t AS new_min, max_t AS new_max,
         CASE WHEN old_id IS NULL THEN 'added'
              WHEN config_id IS NULL THEN 'removed'
              WHEN old_min IS DISTINCT FROM min_t OR old_max IS DISTINCT FROM max_t THEN 'changed' END AS change_kind
  FROM rules FULL JOIN earlier USING (to_email, recency, symbol)
)
SELECT config_id, symbol, to_email, change_kind, old_min, old_max, new_min, new_max
FROM paired JOIN {{usable_documents}} USING (to_email, recency)
WHERE change_kind IS NOT NULL
