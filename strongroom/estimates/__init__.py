"""Approximate aggregations and predictions based on sketches and ML models."""
