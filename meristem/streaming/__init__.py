"""Streaming jobs that update tables incrementally. Results are independent of batch boundaries."""
