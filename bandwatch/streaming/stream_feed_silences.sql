SELECT symbol, fetched_at AS last_seen_at,
       lead(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at) AS next_seen_at
FROM (SELECT DISTINCT symbol, fetched_at FROM market_feed WHERE symbol IS NOT NULL)
QUALIFY coalesce(next_seen_at, (SELECT max(fetched_at) FROM market_feed)) > last_seen_at + INTERVAL 24 HOURS
