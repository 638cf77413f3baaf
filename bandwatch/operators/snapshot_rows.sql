-- The rows of `winners` in the shape of the snapshot table.
SELECT symbol || '_' || run_date AS id, symbol, name, image AS image_url,
       current_price::DECIMAL(18, 2) AS current_price, market_cap::BIGINT AS market_cap, market_cap_rank,
       total_volume::BIGINT AS total_volume, high_24h::DECIMAL(18, 2) AS high_24h, low_24h::DECIMAL(18, 2) AS low_24h,
       price_change_24h::DECIMAL(18, 2) AS price_change_24h,
       price_change_percentage_24h::DECIMAL(18, 2) AS price_change_percentage_24h,
       quoted_at AS last_updated, run_date AS inserted_at
FROM winners
