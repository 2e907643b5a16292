"""Structured Streaming jobs. Results are independent of batch boundaries and arrival order."""
