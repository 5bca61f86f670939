"""Streaming jobs that incrementally update stored tables.

No job drops late data, and each produces the same result regardless of how its input is batched, ordered or
replayed.
"""
