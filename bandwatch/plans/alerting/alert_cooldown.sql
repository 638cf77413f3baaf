WITH RECURSIVE breaches AS MATERIALIZED (
  SELECT seq, symbol, fetched_at, pct, condition,
         row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, seq) AS place,
         count(*) OVER (PARTITION BY symbol) AS places
  FROM {{checked_quotes}}
  WHERE condition IS NOT NULL
),
raised AS (
  SELECT symbol, place, fetched_at FROM breaches WHERE place = 1
  UNION ALL
  SELECT b.symbol, min(b.place), min(b.fetched_at)
  FROM raised r JOIN breaches b ON b.symbol = r.symbol AND b.fetched_at >= r.fetched_at + INTERVAL 6 HOURS
  GROUP BY b.symbol
)
SELECT seq, symbol, fetched_at, pct, condition,
       coalesce(lead(place) OVER (PARTITION BY symbol ORDER BY place) - 1, places) - place AS held_back
FROM raised JOIN breaches USING (symbol, place, fetched_at)
