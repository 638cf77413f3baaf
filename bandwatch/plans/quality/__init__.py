"""Data quality checks for the market data source."""
