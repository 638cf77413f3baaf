SELECT asset_id, date_trunc('hour', quoted_at) AS hour_start, count(*) AS records,
       first(current_price ORDER BY quoted_at, seq) AS open_price, max(current_price) AS high_price,
       min(current_price) AS low_price, last(current_price ORDER BY quoted_at, seq) AS close_price
FROM {{priced_quotes}}
GROUP BY asset_id, hour_start
