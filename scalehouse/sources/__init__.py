"""Data sources and sinks: input tables, the JSON log and the lakehouse layers."""
