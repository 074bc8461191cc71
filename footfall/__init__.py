"""Footfall: ingest web interaction events from keyed Avro topics and analyse them on Spark."""

__version__ = "0.1.0"
