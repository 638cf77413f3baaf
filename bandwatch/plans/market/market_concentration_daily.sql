WITH shares AS (
  SELECT *, cap / sum(cap) OVER (PARTITION BY inserted_at) AS share,
         row_number() OVER (PARTITION BY inserted_at ORDER BY cap DESC NULLS LAST) AS cap_rank
  FROM (SELECT *, CASE WHEN market_cap > 0 THEN market_cap END AS cap FROM market_history)
)
SELECT inserted_at, count(*) AS stored_rows,
       count(*) FILTER (price_change_percentage_24h > 0) AS gainers,
       count(*) FILTER (price_change_percentage_24h < 0) AS losers,
       sum(total_volume)::DECIMAL(38, 0) AS volume, sum(cap)::DECIMAL(38, 0) AS total_cap,
       sum(share) FILTER (cap_rank <= 10) AS top_ten_share, sum(share * share) AS concentration
FROM shares
GROUP BY inserted_at
