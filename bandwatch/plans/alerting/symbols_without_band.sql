SELECT symbol, count(*) AS stored_rows, min(inserted_at) AS first_day, max(inserted_at) AS last_day,
       min(market_cap_rank) AS best_rank,
       (SELECT min(b.symbol) FROM alert_bands b
        WHERE translate(trim(b.symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(h.symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS near_rule
FROM market_history h
WHERE symbol NOT IN (SELECT symbol FROM alert_bands)
GROUP BY symbol
