"""Structured Streaming versions of the incremental jobs, restartable from their checkpoints."""
