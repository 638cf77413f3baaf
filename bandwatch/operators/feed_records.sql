-- Each feed record once, with its quote time in UTC.
WITH records AS (SELECT DISTINCT * FROM market_feed)
SELECT * FROM {{checked_records}}
