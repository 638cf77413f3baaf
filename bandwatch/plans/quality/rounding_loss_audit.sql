WITH records AS (
  SELECT symbol, CASE WHEN current_price > 0 THEN current_price END AS price,
         price_change_percentage_24h::VARCHAR::DOUBLE AS raw,
         round(price_change_percentage_24h, 2)::VARCHAR::DOUBLE AS rounded,
         coalesce(raw < min_t OR raw > max_t, false) AS breach_before,
         coalesce(rounded < min_t OR rounded > max_t, false) AS breach_after
  FROM (SELECT DISTINCT * FROM market_feed) LEFT JOIN alert_bands USING (symbol)
  WHERE symbol IS NOT NULL
)
SELECT symbol, count(*) AS records, count(*) FILTER (round(price, 2) = 0) AS zeroed_prices,
       max(abs(round(price, 2) - price)::DOUBLE / price::DOUBLE) AS max_price_error,
       count(*) FILTER (breach_before AND NOT breach_after) AS hidden_breaches,
       count(*) FILTER (breach_after AND NOT breach_before) AS added_breaches
FROM records
GROUP BY symbol
