"""Sampling and bounded-memory approximate aggregations."""
