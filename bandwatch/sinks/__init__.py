"""Output sinks: day-partitioned Parquet tables, a SQL warehouse and an email sender."""
