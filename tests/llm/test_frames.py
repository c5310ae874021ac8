import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from hazecast.llm.frames import (
    MAX_BROADCAST_BYTES,
    connected_components,
    materialize_lookup,
    number_rows,
)
from tests.support.frames import create_df, settings
from tests.test_scaling import NO_AUTOMATIC_BROADCAST, operators


@pytest.mark.parametrize(("limit", "broadcast"), [(116, True), (115, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, broadcast):
    lookup_df = create_df(spark, "id BIGINT, name STRING", [(1, "x" * 100)])
    with settings(spark, NO_AUTOMATIC_BROADCAST | {MAX_BROADCAST_BYTES: limit}):
        assert (
            "BroadcastExchange"
            in operators(spark.range(9).join(materialize_lookup(lookup_df), "id"))
        ) == broadcast


@pytest.mark.parametrize(("limit", "broadcast"), [(248, True), (247, False)])
def test_lookup_size_includes_nested_values(spark, limit, broadcast):
    lookup_df = create_df(
        spark,
        "id BIGINT, parts ARRAY<STRUCT<name: STRING>>",
        [(1, [{"name": "x" * 100}] * 2)],
    )
    with settings(spark, NO_AUTOMATIC_BROADCAST | {MAX_BROADCAST_BYTES: limit}):
        assert (
            "BroadcastExchange"
            in operators(spark.range(9).join(materialize_lookup(lookup_df), "id"))
        ) == broadcast


def test_number_rows_orders_by_key_and_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(3_000, numPartitions=12).select(
        greatest("id", lit(1_500)).alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, n_rows = number_rows(skewed_df, col("key"))
        rows = sorted(
            numbered_df.select("number", "row.key", spark_partition_id()).collect()
        )
    assert n_rows == 3_000 and [row[:2] for row in rows] == [
        (i, max(i, 1_500)) for i in range(3_000)
    ]
    assert len({partition_id for _, key, partition_id in rows if key == 1_500}) >= 3


def test_sorted_chain_and_star_graphs_each_form_one_component(spark):
    chain_edges = [(i, i + 1) for i in range(40)]
    star_edges = [(500, leaf) for leaf in range(100, 140)]
    components = dict(
        connected_components(
            create_df(
                spark, "a BIGINT, b BIGINT", [*chain_edges, *star_edges, (900, 900)]
            )
        ).collect()
    )
    members = {
        frozenset(node for node in components if components[node] == component_id)
        for component_id in components.values()
    }
    assert members == {
        frozenset(range(41)),
        frozenset([*range(100, 140), 500]),
        frozenset([900]),
    }
