WITH messages AS (
  SELECT id || '_' || condition AS alert_key, 'desk@example.invalid' AS to_email, subject, inserted_at
  FROM {{checked_history}}
  WHERE condition IS NOT NULL
),
outcomes AS (
  SELECT *, CASE WHEN EXISTS (SELECT 1 FROM mail_attempts a
                              WHERE a.alert_key = m.alert_key AND a.to_email = m.to_email
                                AND status_code BETWEEN 200 AND 299)
                 THEN 'already_sent' WHEN isodow(inserted_at) = 7 THEN 'failed' ELSE 'sent' END AS status
  FROM messages m
)
SELECT alert_key, to_email, subject, status, CASE status WHEN 'sent' THEN 202 END AS status_code,
       CASE status WHEN 'failed' THEN 'ConnectionError: the mail service is unavailable' END AS error_text
FROM outcomes
