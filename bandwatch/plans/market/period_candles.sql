SELECT symbol, grain, date_trunc(grain, inserted_at)::DATE AS period_start, count(*) AS stored_days,
       first(current_price ORDER BY inserted_at) FILTER (current_price IS NOT NULL) AS open_price,
       max(current_price) AS high_price, min(current_price) AS low_price,
       last(current_price ORDER BY inserted_at) FILTER (current_price IS NOT NULL) AS close_price,
       sum(total_volume)::DECIMAL(38, 0) AS volume
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM market_history)
GROUP BY symbol, grain, period_start
