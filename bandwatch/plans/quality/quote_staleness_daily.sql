WITH aged AS (SELECT *, (epoch_us(fetched_at) - epoch_us(quoted_at)) / 1e6 AS age FROM {{feed_records}})
SELECT run_date, count(*) AS records, count(*) - count(age) AS unreadable, count(*) FILTER (age < 0) AS ahead,
       count(*) FILTER (age > 3600) AS over_hour, count(*) FILTER (age > 86400) AS over_day,
       count(*) FILTER (quoted_at::DATE <> run_date) AS other_day, median(age) AS median_age, max(age) AS max_age
FROM aged
GROUP BY run_date
