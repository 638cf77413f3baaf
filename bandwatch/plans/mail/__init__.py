"""Alert delivery and delivery reporting."""
