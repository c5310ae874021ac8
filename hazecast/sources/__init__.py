"""Readers for input tables and parsers for stored API responses."""
