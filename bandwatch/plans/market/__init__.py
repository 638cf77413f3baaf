"""Rankings, time series and summaries of the market."""
