WITH due AS (SELECT id || '_' || condition AS alert_key, id FROM {{checked_history}} WHERE condition IS NOT NULL),
mailed AS (SELECT DISTINCT * FROM mail_attempts WHERE to_email = 'desk@example.invalid')
SELECT alert_key, count(attempt_id) AS attempts, count(*) FILTER (status_code BETWEEN 200 AND 299) AS accepted,
       min(attempted_at) FILTER (status_code BETWEEN 200 AND 299) AS first_accepted_at,
       CASE WHEN count(id) = 0 THEN 'no_breach'
            WHEN attempts = 0 THEN 'never_tried'
            WHEN accepted = 0 THEN 'undelivered'
            WHEN accepted = 1 THEN 'delivered' ELSE 'repeated' END AS verdict
FROM due FULL JOIN mailed USING (alert_key)
GROUP BY alert_key
