"""Incremental jobs: Structured Streaming over landed files, with progress
kept in checkpoints and batch-keyed outputs so a restart neither loses nor
repeats rows."""
