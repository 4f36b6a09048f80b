"""Stream jobs over the store logs, on Structured Streaming."""
