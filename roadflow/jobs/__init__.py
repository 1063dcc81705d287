"""Batch jobs. Each takes its tables and folders as arguments and is safe to rerun after an interruption."""
