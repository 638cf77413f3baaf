WITH priced AS (
  SELECT DISTINCT seq, asset_id, run_date, current_price
  FROM market_feed WHERE asset_id IS NOT NULL AND current_price IS NOT NULL
),
peers AS (
  SELECT asset_id, run_date, count(*) AS n,
         CASE WHEN n >= 3 THEN list(current_price ORDER BY current_price)[(n + 1) // 2] END AS median_price
  FROM priced
  WHERE current_price > 0
  GROUP BY asset_id, run_date
)
SELECT priced.*, coalesce(n, 0) AS peer_prices, median_price,
       CASE WHEN current_price <= 0 THEN 'not_positive'
            WHEN current_price >= try(5 * median_price) THEN 'too_high'
            WHEN try(5 * current_price) <= median_price THEN 'too_low' END AS fault
FROM priced LEFT JOIN peers USING (asset_id, run_date)
WHERE fault IS NOT NULL
