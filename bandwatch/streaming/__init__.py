"""Streaming jobs. Each returns a ``DataStreamWriter``; the caller sets the trigger and checkpoint location."""
