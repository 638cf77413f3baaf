SELECT * EXCLUDE (recency), 'Alert: ' || symbol || ' ' || condition || ' threshold' AS subject
FROM {{document_breaches}}
WHERE recency = 1
