WITH winners AS {{feed_winners}}
SELECT * FROM {{snapshot_rows}}
