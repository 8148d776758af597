"""Spark jobs that clean, load, denormalise and mine a film catalogue."""

__version__ = "0.1.0"
