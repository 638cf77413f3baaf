SELECT config_id, symbol, to_email, saved_at, min_t, max_t, recency = 1 AS is_current FROM {{document_rules}}
