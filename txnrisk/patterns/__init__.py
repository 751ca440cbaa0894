"""Fraud signals that span multiple payments and cannot be detected by the per-row rules."""
