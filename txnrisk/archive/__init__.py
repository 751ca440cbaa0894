"""Batch jobs that score the archive and maintain the scored table."""
