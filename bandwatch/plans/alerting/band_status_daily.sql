SELECT inserted_at, count(*) AS stored_rows, count(*) FILTER (NOT has_rule) AS no_rule,
       count(*) FILTER (has_rule AND pct IS NULL) AS no_value,
       count(*) FILTER (condition = 'below') AS below, count(*) FILTER (condition = 'above') AS above,
       count(pct) FILTER (has_rule AND condition IS NULL) AS inside,
       sum(count(condition)) OVER (ORDER BY inserted_at)::BIGINT AS alerts_to_date
FROM {{checked_history}}
GROUP BY inserted_at
