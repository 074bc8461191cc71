"""Data sources and sinks: topics, the schema registry, tables and shared directories."""
