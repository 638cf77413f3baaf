SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY cap DESC NULLS LAST, symbol)::INT AS cap_rank,
       symbol, seq, cap AS market_cap
FROM (SELECT *, market_cap::BIGINT AS cap FROM {{feed_winners}})
QUALIFY cap_rank <= 10
