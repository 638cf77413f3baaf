SELECT seq, symbol, fetched_at, pct,
       coalesce(lag(condition) OVER (PARTITION BY symbol ORDER BY seq), 'inside') AS old_state,
       coalesce(condition, 'inside') AS new_state
FROM {{checked_quotes}}
WHERE pct IS NOT NULL
QUALIFY old_state <> new_state
