"""Batch jobs: entry points that take table names or folders and store their results."""
