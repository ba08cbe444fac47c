"""Structured Streaming jobs over landed chat payloads and room snapshots."""
