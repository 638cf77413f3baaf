WITH in_force AS (
  SELECT to_email, inserted_at, arg_min(config_id, recency) AS config_id
  FROM {{usable_documents}} JOIN (SELECT DISTINCT inserted_at FROM market_history) ON saved_at <= inserted_at::TIMESTAMP
  GROUP BY to_email, inserted_at
)
SELECT to_email, id, config_id, pct, min_t, max_t, condition
FROM {{document_breaches}} JOIN in_force USING (to_email, inserted_at, config_id)
