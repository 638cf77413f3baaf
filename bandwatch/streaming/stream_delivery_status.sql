SELECT alert_key, to_email, count(*) AS attempts, count(*) FILTER (status_code BETWEEN 200 AND 299) AS accepted,
       min(attempted_at) FILTER (status_code BETWEEN 200 AND 299) AS first_accepted_at,
       last(status_code ORDER BY attempt_id) AS last_status_code, accepted = 0 AS needs_retry
FROM (SELECT DISTINCT * FROM mail_attempts)
WHERE to_email IS NOT NULL
GROUP BY alert_key, to_email
