-- Feed records with an asset, a readable time and a positive price.
SELECT * FROM {{feed_records}} WHERE asset_id IS NOT NULL AND quoted_at IS NOT NULL AND current_price > 0
