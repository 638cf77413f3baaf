SELECT inserted_at, CASE WHEN pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
       row_number() OVER (PARTITION BY inserted_at, pct > 0
                          ORDER BY abs(pct) DESC, market_cap DESC NULLS LAST, symbol)::INT
         AS move_rank,
       symbol, pct, current_price, market_cap
FROM (SELECT *, price_change_percentage_24h AS pct FROM market_history)
WHERE pct <> 0
QUALIFY move_rank <= 10
