"""Structured Streaming jobs that apply the batch rules to rows and files as they arrive."""
