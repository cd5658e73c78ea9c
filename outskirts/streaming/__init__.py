"""Structured Streaming jobs that score and aggregate incoming points."""
