"""Structured Streaming jobs: live match status, snapshot dedup, feed upserts and order metrics."""
