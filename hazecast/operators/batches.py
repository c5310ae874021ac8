"""Union and deduplication of overlapping batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from hazecast.columns import KEY
from hazecast.operators.frames import normalize_columns, union_all
from hazecast.operators.periods import CHUNK
from hazecast.session import compute_num_partitions

# Chunk 0 is the newest. Within a chunk, the earliest loaded row takes precedence.
NEWEST_CHUNK_FIRST = (CHUNK, "row_id")

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 750_000


def repartition_by_key(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition up to ``n_rows`` rows by key to bound per-task memory during a merge.

    Merging a key takes many times its compressed size, and adaptive query execution only sees the compressed size.
    """
    return df.repartition(
        compute_num_partitions(
            df.sparkSession, n_rows, _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
        ),
        *KEY,
    )


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches by lower-cased column name, filling missing columns with nulls.

    Empty batches are skipped, so they do not affect the output schema.
    """
    if not batches:
        raise ValueError("There are no batches to combine.")
    non_empty = [batch for batch in batches if not batch.isEmpty()] or batches[:1]
    return union_all(map(normalize_columns, non_empty))


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[str] = KEY,
    order_by: Sequence[Column | str] = NEWEST_CHUNK_FIRST,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ascending ``order_by`` order.

    ``order_by`` must start with a non-null column and be unique within each key. If set, ``count_as`` names an
    output column with the input row count per key. Uses an aggregation rather than a window, so heavily
    skewed keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Primitive values allow hash aggregation. Any struct forces sort aggregation, where one struct is cheapest.
        agg_exprs = [min_by(name, order_by[0]).alias(name) for name in value_cols]
    else:
        first_row = min_by(struct(*value_cols), struct(*order_by))
        agg_exprs = [first_row[name].alias(name) for name in value_cols]
    deduped_df = df.groupBy(*keys).agg(count("*").alias("_n_versions"), *agg_exprs)
    return deduped_df.select(
        *df.columns, *([col("_n_versions").alias(count_as)] if count_as else [])
    )
