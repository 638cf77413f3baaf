SELECT symbol, min_t, max_t, inserted_at AS last_day, days_behind
FROM alert_bands LEFT JOIN {{latest_snapshots}} USING (symbol)
WHERE days_behind IS NULL OR days_behind > 7
