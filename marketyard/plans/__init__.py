"""Transformations that build the marketplace's marts, reports and documents from input tables."""
