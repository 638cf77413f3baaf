SELECT a.symbol, a.inserted_at,
       avg(b.current_price::DOUBLE) FILTER (b.inserted_at > a.inserted_at - 7) AS mean_price_7d,
       avg(b.current_price::DOUBLE) AS mean_price_30d, count(b.price_change_percentage_24h) AS changes_30d,
       stddev_samp(b.price_change_percentage_24h::DOUBLE) AS volatility_30d
FROM market_history a
JOIN market_history b ON a.symbol = b.symbol AND b.inserted_at BETWEEN a.inserted_at - 29 AND a.inserted_at
GROUP BY a.symbol, a.inserted_at
