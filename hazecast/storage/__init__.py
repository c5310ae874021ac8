"""Persistent storage for keyed tables, snapshots, run records and models."""
