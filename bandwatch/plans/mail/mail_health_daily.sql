WITH attempts AS (
  SELECT *, status_code BETWEEN 200 AND 299 AS is_accepted,
         min(attempt_id) FILTER (status_code BETWEEN 200 AND 299) OVER (PARTITION BY alert_key, to_email)
           AS first_accepted
  FROM (SELECT DISTINCT * FROM mail_attempts)
)
SELECT attempted_at::DATE AS mail_day,
       CASE WHEN to_email LIKE '%@%'
            THEN translate(split_part(to_email, '@', -1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            ELSE '(none)' END AS mail_domain,
       count(*) AS attempts, count(*) FILTER (is_accepted) AS accepted,
       count(*) FILTER (status_code = 429) AS throttled,
       count(*) FILTER (status_code IS NULL) AS unanswered,
       count(*) - accepted - throttled - unanswered AS other_failures,
       count(to_email) FILTER (is_accepted AND attempt_id > first_accepted) AS repeats
FROM attempts
GROUP BY mail_day, mail_domain
