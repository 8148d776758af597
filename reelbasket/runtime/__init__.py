"""Spark runtime utilities: sessions, shared scratch space, checkpointing and concurrency."""
