"""Reusable ``DataFrame`` transformations for sensor time series."""
