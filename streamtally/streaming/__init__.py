"""Structured Streaming jobs assembled from the operators."""
