"""Composite reports assembled from the operators."""
