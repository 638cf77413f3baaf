-- Stored rows that breach a rule of any usable document.
SELECT to_email, id, config_id, recency, symbol, inserted_at, price_change_percentage_24h AS pct, min_t, max_t,
       CASE WHEN pct::DOUBLE < min_t THEN 'below' WHEN pct::DOUBLE > max_t THEN 'above' END AS condition
FROM {{document_rules}} JOIN market_history USING (symbol)
WHERE condition IS NOT NULL
