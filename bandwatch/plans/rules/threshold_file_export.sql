SELECT symbol, min_t, max_t FROM alert_bands
