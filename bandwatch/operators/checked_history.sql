-- The stored history with the outcome of the band check.
WITH snapshots AS (SELECT * FROM market_history)
SELECT * FROM {{checked_snapshots}}
