WITH answers AS (
  SELECT *, first(fetched_at) OVER page AS first_at, first(is_good) OVER page AS first_is_good,
         row_number() OVER page AS turn
  FROM {{checked_responses}}
  WHERE vs_currency = 'usd'
  WINDOW page AS (PARTITION BY fetch_id, page_no ORDER BY response_id)
), pages AS (
  SELECT fetch_id, page_no, response_id, is_good FROM answers
  WHERE turn = 1 OR (NOT first_is_good AND fetched_at >= first_at + INTERVAL 5 MINUTES)
  QUALIFY row_number() OVER (PARTITION BY fetch_id, page_no ORDER BY turn = 1, turn) = 1
), records AS (
  SELECT * FROM {{listing_records}} JOIN pages USING (response_id)
  QUALIFY row_number() OVER (
    PARTITION BY fetch_id
    ORDER BY try_cast((item -> 'market_cap')::VARCHAR AS DOUBLE) DESC NULLS LAST, market_cap DESC, page_no, pos) <= 10
), batches AS (
  SELECT *, try_cast(price_change_percentage_24h AS DECIMAL(18, 2))::DOUBLE AS pct,
         row_number() OVER (PARTITION BY fetch_id, symbol ORDER BY page_no DESC, pos DESC) = 1 AS is_last
  FROM {{checked_records}}
), checks AS (
  SELECT fetch_id, bool_or(reasons <> '') AS is_faulty, count_if(is_last) AS symbols,
         count_if(is_last AND bands.symbol IS NULL) AS without_rule,
         count(*) FILTER (is_last AND (pct < min_t OR pct > max_t)) AS breaches
  FROM batches LEFT JOIN alert_bands AS bands ON batches.symbol = bands.symbol
  GROUP BY fetch_id
)
SELECT fetch_id,
       CASE WHEN NOT is_fetched THEN 'fetch_failed' WHEN is_faulty THEN 'load_failed'
            WHEN without_rule > 0 THEN 'check_failed' ELSE 'succeeded' END AS outcome,
       coalesce(CASE WHEN outcome IN ('check_failed', 'succeeded') THEN symbols END, 0)::BIGINT AS loaded,
       coalesce(CASE WHEN outcome = 'check_failed' THEN without_rule END, 0)::BIGINT AS unruled,
       coalesce(CASE WHEN outcome = 'succeeded' THEN breaches END, 0)::BIGINT AS alerts
FROM (SELECT fetch_id, bool_and(is_good) AS is_fetched FROM pages GROUP BY fetch_id) LEFT JOIN checks USING (fetch_id)
