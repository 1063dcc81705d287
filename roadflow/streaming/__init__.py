"""Structured Streaming jobs. Each job starts and returns its queries, which resume from their checkpoints."""
