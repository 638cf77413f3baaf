SELECT * FROM {{listing_snapshots}}
