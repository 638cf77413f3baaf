"""Load records into the daily snapshot table."""
