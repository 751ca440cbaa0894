"""Intermediate output of each pipeline step, keyed by message or record ID, for debugging individual rows."""
