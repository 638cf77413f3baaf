-- Well-formed threshold documents. recency is 1 for each recipient's newest.
SELECT *, row_number() OVER (PARTITION BY to_email ORDER BY saved_at DESC, config_id DESC) AS recency
FROM alert_configs
WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.thresholds') = 'OBJECT'
  AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i:nan|inf)')
