WITH records AS (SELECT * FROM {{listing_elements}} WHERE vs_currency = 'usd'),
loaded AS (
  SELECT unnest(['symbol', 'name', 'image',
                 'current_price', 'market_cap', 'market_cap_rank', 'total_volume', 'high_24h',
                 'low_24h', 'price_change_24h', 'price_change_percentage_24h', 'last_updated']) AS field_name
),
written AS (
  SELECT run_date, e.key AS field_name, e.type = 'NULL' AS is_null
  FROM records, json_each(item) e
  WHERE json_type(item) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY response_id, pos, e.key ORDER BY e.id DESC) = 1
),
days AS (SELECT run_date, count(*) AS records FROM records GROUP BY run_date),
fields AS (SELECT run_date, field_name FROM written UNION SELECT run_date, field_name FROM days, loaded)
SELECT run_date, field_name, field_name IN (SELECT field_name FROM loaded) AS is_loaded,
       count(*) FILTER (NOT is_null) AS filled, count(*) FILTER (is_null) AS null_values,
       max(records) - count(is_null) AS absent
FROM fields JOIN days USING (run_date) LEFT JOIN written USING (run_date, field_name)
GROUP BY run_date, field_name
