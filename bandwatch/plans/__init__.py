"""Batch jobs and reports. Each entry point takes ``(spark, data_dir)`` and runs on the tables in that directory."""
