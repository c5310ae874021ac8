"""Per-station forecasting models, stored in a single table and scored block by block.

All stations use the same algorithm. A station whose rows fit in one task is trained in that task. Larger stations
are split into blocks and trained together, one tree level per job, from the summed histograms of their blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    stddev_pop,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.columns import (
    MODEL_INPUTS,
    PREDICTION,
    ROLLING_MEAN,
    STATION,
    TARGET,
    TIMESTAMP,
)
from hazecast.functions.metrics import rmse
from hazecast.functions.values import all_finite
from hazecast.models import small_trees
from hazecast.models.small_trees import BINS
from hazecast.operators.folds import N_FOLDS
from hazecast.operators.series import number_rows
from hazecast.operators.stations import split_by_stations, join_per_station
from hazecast.session import cached, materialize, write_and_reread

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(small_trees)

MAX_ROWS_PER_TASK = 100_000

_BLOCK = (STATION, "_block")
_MODEL_SCHEMA = "station_id BIGINT, depth INT, base DOUBLE, edges ARRAY<DOUBLE>, splits ARRAY<INT>, leaves ARRAY<DOUBLE>"
_PACKED_SCHEMA = "station_id BIGINT, _block BIGINT, cells BINARY, errors BINARY"
_COUNTED_SCHEMA = "station_id BIGINT, counted ARRAY<DOUBLE>"


@dataclass(frozen=True)
class StationBoostingParams:
    """Hyperparameters for squared-error boosting from the station's mean label, without row or feature sampling."""

    n_estimators: int = 20
    learning_rate: float = 0.15
    max_depth: int = 3


def _edge_ranks(n_rows: Column) -> Column:
    """Return the zero-based ranks of the bin edges among ``n_rows`` sorted values."""
    return transform(
        sequence(lit(1), lit(BINS - 1)),
        lambda k: floor(k * (n_rows.cast("long") - 1) / BINS),
    )


def _single_task_quantiles(df: DataFrame) -> DataFrame:
    """Compute the exact ``quantiles`` of each feature for stations that fit in a single task."""

    def select_edges(values: Column) -> Column:
        return transform(
            _edge_ranks(F.size(values)), lambda rank: values[rank.cast("int")]
        )

    sorted_values = array(
        *(sort_array(collect_list(col(name).cast("double"))) for name in MODEL_INPUTS)
    )
    return df.groupBy(STATION).agg(
        transform(sorted_values, select_edges).alias("quantiles")
    )


def _distributed_quantiles(df: DataFrame) -> DataFrame:
    """Compute exact quantiles for stations of any size, locating each rank from sorted range partition sizes."""
    features = array(*(col(name).cast("double") for name in MODEL_INPUTS))
    values = df.select(STATION, TIMESTAMP, posexplode(features).alias("input", "value"))
    # Include the timestamp in the sort key to spread equal values across partitions.
    ordered = values.orderBy(STATION, "input", "value", TIMESTAMP).drop(TIMESTAMP)
    indexed = materialize(
        ordered.withColumns(
            {"range": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )

    window = Window.partitionBy(STATION, "input")
    size = col("size")
    stats = indexed.groupBy(STATION, "input", "range").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    ranges = stats.withColumns(
        {
            "before": F.sum(size).over(window.orderBy("range")) - size,
            "total": F.sum(size).over(window),
        }
    )
    ranked = ranges.withColumn("rank", explode(_edge_ranks(col("total"))))
    offset = col("rank") - col("before")
    ids = ranked.where(offset.between(0, size - 1)).select(
        (col("first") + offset).alias("id")
    )

    edges = (
        indexed.join(ids, "id")
        .groupBy(STATION, "input")
        .agg(sort_array(collect_list("value")).alias("own"))
    )
    return edges.groupBy(STATION).agg(
        sort_array(collect_list(struct("input", "own")))["own"].alias("quantiles")
    )


def _init_models(df: DataFrame, quantiles: DataFrame, depth: int) -> DataFrame:
    """Initialize each station's model with its mean label and bin edges.

    The last edge is infinite and sends every row left, which allows a node to remain unsplit.
    """
    edges = flatten(
        transform("quantiles", lambda values: array_append(values, float("inf")))
    )
    bins = quantiles.select(STATION, edges.alias("edges"))
    base_scores = df.groupBy(STATION).agg(
        lit(depth).alias("depth"), F.round(avg(TARGET), 9).alias("base")
    )
    empty_trees = {
        "splits": array().cast("array<int>"),
        "leaves": array().cast("array<double>"),
    }
    return base_scores.join(bins, STATION).withColumns(empty_trees)


def _assign_blocks(df: DataFrame, max_rows: int) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a per-station block ID, and a table of all (station, block) pairs."""
    block_counts = materialize(
        df.groupBy(STATION).agg(ceil(count("*") / max_rows).alias("_n_blocks"))
    )
    blocked_df = join_per_station(df, block_counts).withColumn(
        "_block", pmod(xxhash64(TIMESTAMP), "_n_blocks")
    )
    blocks = block_counts.select(
        STATION, explode(sequence(lit(0), col("_n_blocks") - 1)).alias("_block")
    )
    return blocked_df.drop("_n_blocks"), blocks


def _cogroup_with_models(blocked_df: DataFrame, blocks: DataFrame, models: DataFrame):
    """Cogroup the rows of each block with their station's model."""
    # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
    left, right = (
        side.toDF(*side.columns) for side in (blocked_df, models.join(blocks, STATION))
    )
    return left.groupBy(*_BLOCK).cogroup(right.groupBy(*_BLOCK))


def fit_station_models(
    df: DataFrame,
    path: str,
    boosting: StationBoostingParams = StationBoostingParams(),
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> None:
    """Fit one model per station on complete, labelled rows and save the models as a new table keyed by station.

    ``max_rows_per_task`` controls how training is distributed and does not affect the fitted models.
    """
    feature_cols = list(MODEL_INPUTS)
    label_col = TARGET
    station_col = STATION
    n_trees = boosting.n_estimators
    learning_rate = boosting.learning_rate
    depth = boosting.max_depth
    arrow_schema = to_arrow_schema(StructType.fromDDL(_MODEL_SCHEMA))

    def prepare_block(block: pa.Table, model: dict) -> tuple[np.ndarray, np.ndarray]:
        cells = small_trees.to_cells(
            small_trees.to_matrix(block.select(feature_cols)), model["edges"]
        )
        return cells, small_trees.residuals(
            cells, block[label_col].to_numpy().astype(float) - model["base"], model
        )

    def fit_single_block(block: pa.Table, models: pa.Table) -> pa.Table:
        model = small_trees.get_first_model(models)
        cells, errors = prepare_block(block, model)
        for tree_idx in range(n_trees):
            for _ in range(depth):
                model = small_trees.grow(
                    model, small_trees.histogram(cells, errors, model), learning_rate
                )
            errors = small_trees.residuals(cells, errors, model, first_tree=tree_idx)
        return pa.Table.from_pylist(
            [model | {"splits": model["splits"].astype(np.int32)}], arrow_schema
        )

    def pack_block(block: pa.Table, models: pa.Table) -> pa.Table:
        cells, errors = prepare_block(block, small_trees.get_first_model(models))
        packed = {"cells": [cells.tobytes()], "errors": [errors.tobytes()]}
        return pa.table(
            {station_col: models[station_col], "_block": models["_block"], **packed}
        )

    def compute_block_histogram(packed: pa.Table, models: pa.Table) -> pa.Table:
        model = small_trees.get_first_model(models)
        errors = np.frombuffer(packed["errors"][0].as_py())
        cells = np.frombuffer(packed["cells"][0].as_py(), np.int16).reshape(
            len(feature_cols), len(errors)
        )
        histogram = small_trees.histogram(
            cells, small_trees.residuals(cells, errors, model), model
        )
        return pa.table(
            {station_col: packed[station_col], "counted": [histogram.astype(float)]}
        )

    def grow_models(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            models = batch.to_dict("records")
            yield pd.DataFrame(
                [
                    small_trees.grow(model, model.pop("counted"), learning_rate)
                    for model in models
                ]
            )

    df = df.select(col(STATION).cast("long"), TIMESTAMP, *feature_cols, TARGET)
    blocked_df, blocks = _assign_blocks(df, max_rows_per_task)
    large_ids = blocks.where(col("_block") == 1)
    large_df, small_df = split_by_stations(blocked_df, large_ids)
    quantiles = _single_task_quantiles(small_df).unionByName(
        _distributed_quantiles(large_df)
    )
    base_models = materialize(_init_models(df, quantiles, depth))

    models_df = materialize(base_models.join(large_ids, STATION, "left_semi"))
    packed = _cogroup_with_models(
        large_df.drop(TIMESTAMP), blocks, models_df
    ).applyInArrow(pack_block, _PACKED_SCHEMA)
    with cached(packed.repartition(*_BLOCK)) as cached_df:
        for _ in range(0 if models_df.isEmpty() else n_trees * depth):
            parts = _cogroup_with_models(cached_df, blocks, models_df).applyInArrow(
                compute_block_histogram, _COUNTED_SCHEMA
            )
            sums = (
                parts.select(STATION, posexplode("counted"))
                .groupBy(STATION, "pos")
                .agg(F.sum("col").alias("sum"))
            )
            histogram = sort_array(collect_list(struct("pos", "sum")))["sum"].alias(
                "counted"
            )
            with_histograms = models_df.join(
                sums.groupBy(STATION).agg(histogram), STATION
            )
            models_df = write_and_reread(
                with_histograms.mapInPandas(grow_models, _MODEL_SCHEMA)
            )

    grouped = _cogroup_with_models(
        small_df.drop(TIMESTAMP),
        blocks,
        base_models.join(large_ids, STATION, "left_anti"),
    )
    grouped.applyInArrow(fit_single_block, _MODEL_SCHEMA).unionByName(
        models_df
    ).write.parquet(path)


def predict_per_station(
    df: DataFrame, path: str, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Score each row with its station's saved model. The prediction is null if the model or a feature is missing."""
    blocked_df, blocks = _assign_blocks(df, max_rows_per_task)
    models = df.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path)
    models = models.withColumn(
        STATION, col(STATION).try_cast(df.schema[STATION].dataType)
    )
    schema = blocked_df.withColumn("_forecast", lit(None).cast("double")).schema
    # Tasks receive timestamps in the session time zone but must return them in UTC.
    feature_cols = list(MODEL_INPUTS)
    arrow_schema = to_arrow_schema(schema)

    def score_block(block: pa.Table, model_table: pa.Table) -> pa.Table:
        values = pa.nulls(len(block))
        if len(model_table):
            values = pa.array(
                small_trees.forecast(
                    small_trees.to_matrix(block.select(feature_cols)),
                    small_trees.get_first_model(model_table),
                )
            )
        return block.append_column("_forecast", values).cast(arrow_schema)

    scored = _cogroup_with_models(blocked_df, blocks, models).applyInArrow(
        score_block, schema
    )
    return scored.select(
        *df.columns, when(all_finite(MODEL_INPUTS), col("_forecast")).alias(PREDICTION)
    )


def hold_out_newest(df: DataFrame, n_parts: int = N_FOLDS + 1) -> DataFrame:
    """Flag the latest ``1 / n_parts`` of each station's rows as ``held_out``.

    Stations with fewer than ``n_parts`` rows are dropped.
    """
    row_counts = materialize(
        df.groupBy(STATION).agg(count("*").alias("_n")).where(col("_n") >= n_parts)
    )
    n_train = col("_n") - floor(col("_n") / n_parts)
    numbered = number_rows(join_per_station(df, row_counts), "_place")
    return numbered.select(*df.columns, (col("_place") > n_train).alias("held_out"))


def evaluate_station_models(
    df: DataFrame,
    path: str,
    boosting: StationBoostingParams = StationBoostingParams(),
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Fit and save a model per station, then compare it with a rolling-mean baseline on the held-out latest rows."""
    held_out = col("held_out")
    split_df = materialize(hold_out_newest(materialize(df)))
    fit_station_models(split_df.where(~held_out), path, boosting, max_rows_per_task)

    train_label = when(~held_out, col(TARGET))
    test_label = when(held_out, col(TARGET))
    return (
        predict_per_station(split_df, path, max_rows_per_task)
        .groupBy(STATION)
        .agg(
            count(train_label).alias("n_train"),
            count(test_label).alias("n_test"),
            F.min(when(held_out, col(TIMESTAMP))).alias("test_start"),
            stddev_pop(train_label).alias("label_sd"),
            rmse(test_label, col(ROLLING_MEAN)).alias("baseline_rmse"),
            rmse(train_label, col(PREDICTION)).alias("train_rmse"),
            rmse(test_label, col(PREDICTION)).alias("test_rmse"),
        )
    )
