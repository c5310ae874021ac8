"""Structured Streaming jobs that incrementally update keyed tables.

Results are independent of arrival order, batch boundaries and restarts. A watermark would break that
guarantee by dropping late rows, and without one Spark's state store would grow unbounded. Each job therefore
keeps its state in partitioned tables and merges every micro-batch into them idempotently.
"""
