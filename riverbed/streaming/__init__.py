"""Structured Streaming versions of the jobs: arriving files in, checkpointed sinks out."""
