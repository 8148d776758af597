"""Measure the memory allocated by worker code."""

import tracemalloc


def measure_peak_memory(func):
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
