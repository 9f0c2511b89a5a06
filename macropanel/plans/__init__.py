"""Batch jobs that extract, transform, validate and load, either in full or incrementally for changed entities."""
