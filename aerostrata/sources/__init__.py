"""Data sources and sinks: the provider API, files, tables and databases."""
