"""Structured Streaming jobs. Each can run continuously, for a set time, or until all available input is processed."""
