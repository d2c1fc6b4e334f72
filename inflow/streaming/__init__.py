"""Structured Streaming: triggers, checkpointed table sinks and streaming aggregates."""
