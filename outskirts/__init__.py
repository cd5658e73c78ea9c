"""Cluster numeric points on Spark and detect outliers within each cluster."""

__version__ = "0.1.0"
