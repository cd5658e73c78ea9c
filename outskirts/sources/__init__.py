"""Readers for point tables and CSV files, and fault-tolerant writers for results."""
