"""DataFrame utilities: size-aware broadcast lookups, global row numbering and connected components."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from hazecast.session import materialize, write_and_reread

# Config key for the maximum estimated size of a broadcast lookup table, in bytes.
MAX_BROADCAST_BYTES = "spark.hazecast.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 16 * 1024**2

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of ``value`` in a row: an 8-byte word plus any variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        return 8 + zeroifnull(octet_length(value))
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, item: acc + _estimate_size_bytes(item, data_type.elementType),
        )
        return 8 + zeroifnull(total)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(8),
        )
    return lit(8)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame of scalars, arrays and structs if it fits the size limit.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    limit = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    row_bytes = sum(
        _estimate_size_bytes(col(field.name), field.dataType) for field in df.schema
    )
    n_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if n_bytes <= limit else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a lookup table for joins, with a broadcast hint if it is small enough."""
    return broadcast_if_small(materialize(df))


def number_rows(df: DataFrame, *order_by: Column) -> tuple[DataFrame, int]:
    """Return ``df`` as a ``row`` struct and a zero-based ``number`` in the given order, along with the row count.

    Rows are range-partitioned, sorted and materialized, then offset by the total size of all preceding partitions.
    The source partition ID breaks ties, so rows with equal sort keys can spread across partitions.
    """
    sorted_df = df.select(
        struct("*").alias("row"),
        struct(*order_by).alias("key"),
        spark_partition_id().alias("origin"),
    ).orderBy("key", "origin")
    with_id = materialize(
        sorted_df.select("row", monotonically_increasing_id().alias("id"))
    )
    with_partition = with_id.withColumn("range", shiftright("id", _ROW_BITS))

    # There is one row per partition, so the unpartitioned window and the broadcast both stay small.
    sizes = with_partition.groupBy("range").count()
    offsets = materialize(
        sizes.withColumn(
            "before", F.sum("count").over(Window.orderBy("range")) - col("count")
        )
    )
    row_number = col("before") + col("id") % 2**_ROW_BITS
    numbered_df = with_partition.join(broadcast(offsets), "range").select(
        "row", row_number.alias("number")
    )
    return numbered_df, offsets.agg(F.sum("count")).first()[0] or 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, identified by one of its member nodes.

    Each iteration contracts every node into its lowest-ranked neighbour and drops self-loops and duplicate edges.
    Ranking by ID collapses a star graph immediately. Every third iteration ranks by a reseeded hash, which shrinks
    any graph by a constant fraction, so even a long chain converges in a logarithmic number of iterations.
    """
    mappings = []
    for iteration in count(1):
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), array("a", "b").alias("ends")
        )
        neighbours = endpoints.select("node", explode("ends").alias("other"))
        rank = xxhash64("other", lit(iteration)) if iteration % 3 == 0 else col("other")
        assignments = materialize(
            neighbours.groupBy("node").agg(min_by("other", rank).alias("component"))
        )
        mapping = broadcast_if_small(assignments)
        mappings.append(mapping if mappings else assignments)
        edges = write_and_reread(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter(col("new_a") != col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
        if edges.count() == 0:
            break

    components, *later_mappings = mappings
    for mapping in later_mappings:
        joined_df = components.join(
            mapping.toDF("component", "survivor"), "component", "left"
        )
        components = joined_df.select(
            "node", coalesce("survivor", "component").alias("component")
        )
    return components
