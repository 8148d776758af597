"""Schema definitions for the raw dump, catalogue tables and document collections."""
