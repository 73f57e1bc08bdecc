"""Data sources and sinks: tables, topics, stores and JSON Lines files."""
