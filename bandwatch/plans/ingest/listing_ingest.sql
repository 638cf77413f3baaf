SELECT * EXCLUDE (item, overflows) FROM {{listing_records}}
