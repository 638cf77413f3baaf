"""Fetch market listings and parse them into typed records."""
