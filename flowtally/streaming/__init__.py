"""Structured Streaming building blocks: restartable jobs, sinks and event-time windows."""
