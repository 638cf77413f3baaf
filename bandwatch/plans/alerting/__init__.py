"""Check quotes and snapshots against their alert bands."""
