WITH bounds AS (
  SELECT bound, regexp_replace(bound::VARCHAR::DECIMAL(38, 18)::VARCHAR, '(\.\d+?)0*$', '\1') AS printed
  FROM (SELECT min_t AS bound FROM alert_bands UNION SELECT max_t FROM alert_bands)
)
SELECT id, symbol, inserted_at, pct, min_t, max_t, condition, subject,
       '<p>The 24h price change percentage for '
         || replace(replace(replace(symbol, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
         || ' is ' || pct || '%, which is ' || condition || ' the set thresholds of '
         || coalesce(low.printed, 'None') || '% minimum and '
         || coalesce(high.printed, 'None') || '% maximum.</p>' AS body,
       'Alert sent for ' || symbol || '. Condition: ' || condition
         || '. Price change percentage: ' || pct || '%' AS log_line
FROM {{checked_history}}
LEFT JOIN bounds low ON low.bound = min_t
LEFT JOIN bounds high ON high.bound = max_t
WHERE condition IS NOT NULL
