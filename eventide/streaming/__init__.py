"""Structured Streaming jobs and the replay source for stored logs."""
