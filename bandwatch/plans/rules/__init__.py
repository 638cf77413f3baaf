"""Read, audit and tune alert rules."""
