SELECT symbol, * EXCLUDE (symbol), (max(inserted_at) OVER () - inserted_at)::INT AS days_behind
FROM market_history
QUALIFY inserted_at = max(inserted_at) OVER (PARTITION BY symbol)
