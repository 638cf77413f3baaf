WITH usable AS {{usable_documents}},
rules AS {{document_rules}},
listed AS (
  SELECT config_id, e.value ->> '$' AS symbol
  FROM usable, json_each(body, '$.symbols') e
  WHERE json_type(body, '$.symbols') = 'ARRAY' AND e.type = 'VARCHAR'
),
findings AS (
  SELECT config_id, 'unusable' AS finding, '' AS symbol FROM alert_configs ANTI JOIN usable USING (config_id)
  UNION SELECT config_id, 'missing_bound', symbol FROM rules WHERE min_t IS NULL OR max_t IS NULL
  UNION SELECT config_id, 'inverted', symbol FROM rules WHERE min_t > max_t
  UNION SELECT config_id, 'repeated', symbol FROM rules WHERE times_written > 1
  UNION SELECT config_id, 'not_listed', symbol FROM rules ANTI JOIN listed USING (config_id, symbol)
  UNION SELECT config_id, 'no_threshold', symbol FROM listed ANTI JOIN rules USING (config_id, symbol)
)
SELECT config_id, finding, symbol, to_email FROM findings JOIN alert_configs USING (config_id)
