"""Structured Streaming queries: checkpointed, replay-safe, runnable to the end of input."""
