"""Definitions of the tables, feeds and document collections, and their data quality rules."""
