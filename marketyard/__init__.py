"""Spark pipelines for marketplace data: profiling, loading, reporting and incremental updates."""

__version__ = "0.1.0"
