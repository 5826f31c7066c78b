"""Data sources and sinks: raw files, stored tables and the catalog."""
