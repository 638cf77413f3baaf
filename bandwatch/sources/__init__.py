"""Readers for quote tables, landed listings and threshold files, and transports for the market API."""
