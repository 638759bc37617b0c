"""Structured Streaming jobs over the event log and raw log deliveries."""
