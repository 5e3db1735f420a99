"""Structured Streaming: channels, checkpointed counts, stateful timed groups and runners."""
