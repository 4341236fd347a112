"""Structured Streaming jobs. Each takes a streaming DataFrame, its sinks and a checkpoint location."""
