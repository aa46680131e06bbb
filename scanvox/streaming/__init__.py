"""The continuous message cleaner on Structured Streaming."""
