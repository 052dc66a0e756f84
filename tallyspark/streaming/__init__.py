"""Structured Streaming jobs that keep current orders, status counts and
monthly revenue up to date as rows land, with exactly-once progress."""
