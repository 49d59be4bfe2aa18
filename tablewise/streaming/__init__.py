"""Structured Streaming runners, per-batch outputs and keyed tables kept by a stream."""
