WITH quotes AS (SELECT *, current_price::VARCHAR::DOUBLE AS price FROM {{priced_quotes}})
SELECT q.seq, q.asset_id, b.seq AS base_seq, 100 * (q.price - b.price) / b.price AS computed_pct,
       q.price_change_percentage_24h::VARCHAR::DOUBLE AS reported_pct,
       round(abs(computed_pct - reported_pct), 11) > 1 AS mismatch
FROM quotes q JOIN quotes b
  ON b.asset_id = q.asset_id AND b.quoted_at BETWEEN q.quoted_at - INTERVAL 25 HOURS AND q.quoted_at - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY q.seq ORDER BY b.quoted_at DESC, b.seq DESC) = 1
