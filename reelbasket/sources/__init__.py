"""Readers and writers for files, stored tables and external databases."""
