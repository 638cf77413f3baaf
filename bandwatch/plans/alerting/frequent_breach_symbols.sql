SELECT symbol, count(*) AS breaches, sum(count(*)) OVER ()::BIGINT AS total_breaches
FROM {{checked_quotes}}
WHERE condition IS NOT NULL
GROUP BY symbol
QUALIFY breaches * 500 >= total_breaches
