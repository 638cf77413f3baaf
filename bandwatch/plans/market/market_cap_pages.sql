SELECT inserted_at,
       row_number() OVER (PARTITION BY inserted_at ORDER BY market_cap DESC NULLS LAST, symbol) AS cap_rank,
       (cap_rank + 9) // 10 AS page_no, ((cap_rank - 1) % 10 + 1)::INT AS pos, symbol, market_cap,
       market_cap_rank - cap_rank AS rank_gap
FROM market_history
