"""Structured Streaming jobs that keep the catalogue and its association rules up to date."""
