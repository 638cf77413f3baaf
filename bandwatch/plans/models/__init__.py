"""Models trained on quotes and snapshots."""
