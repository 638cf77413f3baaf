WITH RECURSIVE passes AS (
  SELECT symbol, count(*) AS total, 0 AS rounds, list(price_change_percentage_24h::VARCHAR::DOUBLE) AS kept
  FROM (SELECT DISTINCT * FROM market_feed)
  WHERE symbol IS NOT NULL AND price_change_percentage_24h IS NOT NULL
  GROUP BY symbol
  HAVING count(*) >= 20
  UNION ALL
  SELECT symbol, total, rounds + 1, list_filter(kept, lambda x: abs(x - centre) <= half_width) AS inside
  FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_samp(kept) AS half_width FROM passes)
  WHERE list_min(kept) < list_max(kept) AND greatest(centre - list_min(kept), list_max(kept) - centre) > half_width
)
SELECT symbol, len(kept) AS kept, total - len(passes.kept) AS dropped, rounds,
       list_avg(passes.kept) AS centre, 3 * list_stddev_samp(passes.kept) AS half_width
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol)
