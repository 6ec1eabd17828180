"""Feature jobs driven by Structured Streaming sources."""
