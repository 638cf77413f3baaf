-- The typed records of good usd responses, with their JSON item and whether a number was too large to be typed.
SELECT response_id, pos, run_date,
       CASE json_type(item, '$.id') WHEN 'VARCHAR' THEN item ->> 'id' END AS asset_id,
       CASE json_type(item, '$.symbol') WHEN 'VARCHAR' THEN item ->> 'symbol' END AS symbol,
       CASE json_type(item, '$.name') WHEN 'VARCHAR' THEN item ->> 'name' END AS name,
       CASE json_type(item, '$.image') WHEN 'VARCHAR' THEN item ->> 'image' END AS image,
       try_cast((item -> 'current_price')::VARCHAR AS DECIMAL(38, 18)) AS current_price,
       try_cast((item -> 'market_cap')::VARCHAR AS DECIMAL(38, 18)) AS market_cap,
       CASE WHEN try_cast((item -> 'market_cap_rank')::VARCHAR AS DECIMAL(38, 18)) % 1 = 0
            THEN try_cast(item ->> 'market_cap_rank' AS INT) END AS market_cap_rank,
       try_cast((item -> 'total_volume')::VARCHAR AS DECIMAL(38, 18)) AS total_volume,
       try_cast((item -> 'high_24h')::VARCHAR AS DECIMAL(38, 18)) AS high_24h,
       try_cast((item -> 'low_24h')::VARCHAR AS DECIMAL(38, 18)) AS low_24h,
       try_cast((item -> 'price_change_24h')::VARCHAR AS DECIMAL(38, 18)) AS price_change_24h,
       try_cast((item -> 'price_change_percentage_24h')::VARCHAR AS DECIMAL(38, 18)) AS price_change_percentage_24h,
       CASE json_type(item, '$.last_updated') WHEN 'VARCHAR' THEN item ->> 'last_updated' END AS last_updated,
       item,
       len([kind FOR kind IN json_type(item, ['$.current_price', '$.market_cap', '$.total_volume', '$.high_24h',
                                             '$.low_24h', '$.price_change_24h', '$.price_change_percentage_24h'])
            IF kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')])
       > list_count([current_price, market_cap, total_volume, high_24h, low_24h, price_change_24h,
                     price_change_percentage_24h])
       OR coalesce(round(try_cast((item -> 'market_cap_rank')::VARCHAR AS DOUBLE)), 0)
          NOT BETWEEN -2147483648 AND 2147483647 AS overflows
FROM {{listing_elements}}
WHERE vs_currency = 'usd'
