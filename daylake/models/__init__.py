"""Scoring and prediction models built on the loaded events."""
