-- The rows of `snapshots` with their band and the outcome of the check.
SELECT s.*, s.price_change_percentage_24h AS pct, b.symbol IS NOT NULL AS has_rule, min_t, max_t,
       CASE WHEN pct::DOUBLE < min_t THEN 'below' WHEN pct::DOUBLE > max_t THEN 'above' END AS condition,
       'Alert: ' || s.symbol || ' ' || condition || ' threshold' AS subject
FROM snapshots s LEFT JOIN alert_bands b ON s.symbol = b.symbol
