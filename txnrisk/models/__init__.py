"""Fraud models: training on labelled payments, evaluation and scoring on the live topic."""
