"""Structured Streaming jobs: per-batch, running and windowed aggregates, and
the click-fraud blacklist loop."""
