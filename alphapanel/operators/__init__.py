"""Reusable DataFrame operators: dedup, resampling, as-of snapping, windows, scaling."""
