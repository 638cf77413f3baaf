SELECT seq, asset_id, count(*) OVER past_day AS window_records,
       max(current_price) OVER past_day AS seen_high, min(current_price) OVER past_day AS seen_low,
       coalesce(seen_high > high_24h OR seen_low < low_24h, false) AS too_narrow
FROM {{priced_quotes}}
WINDOW past_day AS (PARTITION BY asset_id ORDER BY epoch_us(quoted_at)
                    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
