-- Every pair that comoving_symbol_pairs searches for, found by trying them all.
WITH centred AS (
  SELECT symbol, inserted_at, pct - avg(pct) OVER own AS deviation
  FROM (SELECT *, price_change_percentage_24h::DOUBLE AS pct FROM market_history)
  WHERE pct IS NOT NULL
  WINDOW own AS (PARTITION BY symbol)
  QUALIFY count(*) OVER own >= 30 AND min(pct) OVER own < max(pct) OVER own
),
units AS (SELECT *, deviation / sqrt(sum(deviation ^ 2) OVER (PARTITION BY symbol)) AS unit FROM centred)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, sum(a.unit * b.unit) AS similarity, count(*) AS common_days
FROM units a JOIN units b ON a.inserted_at = b.inserted_at AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING similarity >= 0.85
