"""Batch jobs for the film catalogue, composed from the operators."""
