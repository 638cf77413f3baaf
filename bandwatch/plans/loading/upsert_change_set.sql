WITH winners AS {{feed_winners}},
compared AS (
  SELECT n.id, w.seq, o.id IS NULL AS is_new, concat_ws(',',
      CASE WHEN n.current_price IS DISTINCT FROM o.current_price THEN 'current_price' END,
      CASE WHEN n.high_24h IS DISTINCT FROM o.high_24h THEN 'high_24h' END,
      CASE WHEN n.image_url IS DISTINCT FROM o.image_url THEN 'image_url' END,
      CASE WHEN n.last_updated IS DISTINCT FROM o.last_updated THEN 'last_updated' END,
      CASE WHEN n.low_24h IS DISTINCT FROM o.low_24h THEN 'low_24h' END,
      CASE WHEN n.market_cap IS DISTINCT FROM o.market_cap THEN 'market_cap' END,
      CASE WHEN n.market_cap_rank IS DISTINCT FROM o.market_cap_rank THEN 'market_cap_rank' END,
      CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END,
      CASE WHEN n.price_change_24h IS DISTINCT FROM o.price_change_24h THEN 'price_change_24h' END,
      CASE WHEN n.price_change_percentage_24h IS DISTINCT FROM o.price_change_percentage_24h
           THEN 'price_change_percentage_24h' END,
      CASE WHEN n.total_volume IS DISTINCT FROM o.total_volume THEN 'total_volume' END
    ) AS differing
  FROM {{snapshot_rows}} n
  JOIN winners w ON w.symbol = n.symbol AND w.run_date = n.inserted_at
  LEFT JOIN market_history o ON o.id = n.id
)
SELECT id, seq, CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS change_kind,
       CASE WHEN change_kind = 'update' THEN differing END AS changed_columns
FROM compared
