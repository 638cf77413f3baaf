-- Feed records that have a rule, with the rounded change and the outcome of the check.
SELECT *, try_cast(price_change_percentage_24h AS DECIMAL(18, 2)) AS pct,
       CASE WHEN pct::DOUBLE < min_t THEN 'below' WHEN pct::DOUBLE > max_t THEN 'above' END AS condition
FROM {{feed_records}} JOIN alert_bands USING (symbol)
