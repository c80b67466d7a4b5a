"""Analytical reports over the loaded events."""
