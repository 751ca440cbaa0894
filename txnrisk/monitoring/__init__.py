"""Pipeline monitoring for lost, late, duplicate and malformed messages."""
