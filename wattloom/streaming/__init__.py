"""Structured Streaming jobs. Each consumes a stream and maintains tables in an output folder."""
