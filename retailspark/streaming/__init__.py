"""Structured Streaming versions of the incremental order-feed jobs."""
