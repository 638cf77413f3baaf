-- The rows of `records` with quoted_at, and with the faulty columns as reasons.
SELECT *, concat_ws(',',
    CASE WHEN current_price IS NOT NULL AND try_cast(current_price AS DECIMAL(18, 2)) IS NULL THEN 'current_price' END,
    CASE WHEN high_24h IS NOT NULL AND try_cast(high_24h AS DECIMAL(18, 2)) IS NULL THEN 'high_24h' END,
    CASE WHEN strlen(image) > 255 THEN 'image' END,
    CASE WHEN quoted_at IS NULL THEN 'last_updated' END,
    CASE WHEN low_24h IS NOT NULL AND try_cast(low_24h AS DECIMAL(18, 2)) IS NULL THEN 'low_24h' END,
    CASE WHEN market_cap IS NOT NULL AND try_cast(market_cap AS BIGINT) IS NULL THEN 'market_cap' END,
    CASE WHEN strlen(name) > 50 THEN 'name' END,
    CASE WHEN price_change_24h IS NOT NULL AND try_cast(price_change_24h AS DECIMAL(18, 2)) IS NULL
         THEN 'price_change_24h' END,
    CASE WHEN price_change_percentage_24h IS NOT NULL
              AND try_cast(price_change_percentage_24h AS DECIMAL(18, 2)) IS NULL
         THEN 'price_change_percentage_24h' END,
    CASE WHEN symbol IS NULL OR strlen(symbol) > 10 THEN 'symbol' END,
    CASE WHEN total_volume IS NOT NULL AND try_cast(total_volume AS BIGINT) IS NULL THEN 'total_volume' END
  ) AS reasons
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(last_updated,
                     '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                   AND last_updated NOT LIKE '0000%'
              THEN try_cast(regexp_replace(last_updated, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                   - to_minutes(CASE last_updated[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
                                * coalesce(try_cast(last_updated[-5:-4] AS INT) * 60
                                           + try_cast(last_updated[-2:] AS INT), 0))
         END AS quoted_at
  FROM records
)
