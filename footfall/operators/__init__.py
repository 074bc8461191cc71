"""Reusable transformations and batch jobs for topic records and landing tables."""
