"""Data sources and sinks: topics, tables, the label queue and synthetic payments."""
