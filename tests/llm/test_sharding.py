import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from hazecast.llm.sharding import (
    FeistelShuffle,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    numbered,
    collect_sorted_tuples,
    with_conflicting_columns,
)


@pytest.mark.parametrize("n_rows", [1, 2, 3, 16, 17, 1_057])
def test_shuffle_is_an_invertible_permutation(spark, n_rows):
    shuffle = FeistelShuffle(n_rows, seed=3)
    permuted = spark.range(n_rows).withColumn("position", shuffle.permute(col("id")))
    rows = permuted.withColumn("back", shuffle.invert(col("position"))).collect()
    assert sorted(row.position for row in rows) == list(range(n_rows))
    assert all(row.back == row.id for row in rows)


def test_consecutive_ids_are_distributed_uniformly_across_trillions_of_rows(spark):
    n_rows = 7 * 10**12 + 1
    seed0_position, seed1_position = (
        FeistelShuffle(n_rows, seed).permute(col("id")) for seed in (0, 1)
    )
    rows = np.array(
        spark.range(4_000)
        .select(
            "id",
            seed0_position,
            seed1_position,
            FeistelShuffle(n_rows).invert(seed0_position),
        )
        .collect()
    )
    assert (rows[:, 0] == rows[:, 3]).all()
    assert np.abs(np.corrcoef(rows[:, :3].T) - np.eye(3)).max() < 0.06
    assert np.histogram(rows[:, 1], bins=10, range=(0, n_rows))[0].min() > 330


def test_edge_case_slot_assignment_is_contiguous_and_independent_of_input_order(spark):
    rows = [*EDGE_CASE_ROWS, *numbered(["same"] * 20)]
    assigned = assign_shards(with_conflicting_columns(documents(spark, rows)), 4)
    assert collect_sorted_tuples(
        assigned.select("doc_id", "text", "lang", "source")
    ) == sort_rows(rows)
    assert collect_sorted_tuples(assigned.select("shard", "slot")) == sort_rows(
        (p % 4, p // 4) for p in range(len(rows))
    )
    assert assigned.filter(
        row_number_at(col("shard"), col("slot"), len(rows), 4) != col("row_number")
    ).isEmpty()
    reordered = with_conflicting_columns(documents(spark, rows[::-1])).repartition(3)
    assert collect_sorted_tuples(assign_shards(reordered, 4)) == collect_sorted_tuples(
        assigned
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, numbered("abcdefghij")), 3),
        str(tmp_path / "shards"),
    )
    slots = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}")["slot"].to_pylist()
        for shard in range(3)
    ]
    assert slots == [[0, 1, 2, 3], [0, 1, 2], [0, 1, 2]]
