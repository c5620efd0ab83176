"""Data sources and sinks: input tables, landed CSV files and persisted tables."""
