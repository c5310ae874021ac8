"""DuckDB SQL equivalents of the ``hazecast.queries.tables`` queries."""

from hazecast.queries.common_sql import AS_OF, BATCHES, HISTORY

READ_FEATURE_TABLE = (
    f"SELECT *, strftime(timestamp, '%Y-%m') AS year_month FROM ({HISTORY})"
)

DEDUP_KEEP_FIRST = f"""
SELECT station_id, timestamp, * EXCLUDE (station_id, timestamp),
       count(*) OVER (PARTITION BY station_id, timestamp) AS n_versions
FROM ({BATCHES}) QUALIFY row_number() OVER (PARTITION BY station_id, timestamp ORDER BY chunk_no, row_id) = 1
"""

MERGED_HISTORY = f"""
SELECT * FROM ({HISTORY}) ANTI JOIN history_batches USING (station_id, timestamp)
UNION ALL BY NAME
SELECT * EXCLUDE (n_versions) FROM ({DEDUP_KEEP_FIRST})
"""

UPSERT_FEATURES = f"SELECT * EXCLUDE (row_id, chunk_no) FROM ({MERGED_HISTORY})"

UPSERT_PREVIEW = f"""
SELECT strftime(timestamp, '%Y-%m') AS year_month,
       count(*) FILTER (stored.station_id IS NULL) AS n_inserted,
       count(*) FILTER (stored.station_id = incoming.station_id) AS n_replaced,
       count(*) FILTER (incoming.station_id IS NULL) AS n_kept,
       count(row_id) FILTER (stored.target_24h_mean IS NOT NULL AND incoming.target_24h_mean IS NULL)
           AS n_labels_lost,
       count(stored.station_id) FILTER (stored.target_24h_mean IS NULL AND incoming.target_24h_mean IS NOT NULL)
           AS n_labels_gained
FROM ({HISTORY}) stored FULL JOIN ({DEDUP_KEEP_FIRST}) incoming USING (station_id, timestamp) GROUP BY ALL
"""

WRITE_SNAPSHOT = f"SELECT * FROM ({HISTORY}) WHERE timestamp BETWEEN {AS_OF} - INTERVAL 14 DAYS AND {AS_OF}"
