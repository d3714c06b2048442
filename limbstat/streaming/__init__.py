"""Structured Streaming jobs: each keeps its progress in a checkpoint and
writes every micro-batch under its batch id with overwrite, so a replayed
batch rewrites the same files instead of adding rows."""
