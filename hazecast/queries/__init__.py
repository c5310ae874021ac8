"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables defined in ``hazecast.sources.tables``. Queries that write data use a
new workspace under ``spark.checkpoint.dir``; use the CLI or ``hazecast.plans`` for a persistent workspace.
Queries that parse responses first apply ``hazecast.session.configure`` to their session.

Each ``*_sql`` module provides equivalent DuckDB SQL for its sibling module, used as a reference in tests.
"""

from datetime import UTC, datetime

# Default as-of timestamp for time-dependent queries.
DEFAULT_AS_OF = datetime(2026, 3, 1, tzinfo=UTC)
