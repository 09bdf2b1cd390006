"""Run feeds as Structured Streaming queries."""
