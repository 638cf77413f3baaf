-- Any record of a quote may supply the other columns, so only the key is fixed.
SELECT DISTINCT asset_id, quoted_at FROM {{feed_records}} WHERE asset_id IS NOT NULL AND quoted_at IS NOT NULL
