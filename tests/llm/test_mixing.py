import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from hazecast.llm.columns import word_count
from hazecast.llm.mixing import compute_capped_targets, mix_sources, repeat_copies
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.frames import create_df

TARGETS_SCHEMA = "source STRING, target DOUBLE"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [
        (i, ("web", "code", None)[i % 3], int(rng.lognormvariate(5, 1)), rng.random())
        for i in range(900)
    ]
    return create_df(
        spark, "doc_id BIGINT, source STRING, size BIGINT, grade DOUBLE", rows
    )


def run_mixing(docs, targets: dict, **options) -> pd.DataFrame:
    result = mix_sources(
        docs,
        create_df(docs.sparkSession, TARGETS_SCHEMA, targets.items()),
        col("size"),
        **options,
    )
    return (
        result.select("document.*", "rate", "copies")
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )


def totals(mix: pd.DataFrame, column: str) -> dict:
    return (
        (mix[column] * mix["size"]).groupby(mix.source.fillna("null")).sum().to_dict()
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sources = [("a", 10, 5), ("b", 90, 2), ("c", 300, 1), ("d", 0, 5), ("e", 200, 1)]
    targets = compute_capped_targets(
        create_df(spark, "source STRING, tokens BIGINT, weight INT", sources), 1.5, 2
    )
    assert dict(targets.select("source", "target").collect()) == {
        "a": 20,
        "b": 180,
        "c": 350,
        "d": 0,
        "e": 350,
    }


def test_copy_counts_meet_targets_regardless_of_partitioning(docs):
    targets = {"web": 20_000.0, "code": 110_000.0, None: 70_000.0}
    mix = run_mixing(docs, targets)
    assert totals(mix, "rate") == pytest.approx(
        {"web": 20_000, "code": 110_000, "null": 70_000}
    )
    assert totals(mix, "copies") == pytest.approx(totals(mix, "rate"), abs=50)
    assert ((mix.copies - mix.rate).abs() < 1).all()
    for size_mask in (mix["size"] < 150, mix["size"] >= 150):
        assert mix.copies[size_mask].mean() == pytest.approx(
            mix.rate[size_mask].mean(), abs=0.07
        )
    assert run_mixing(docs.repartition(5), targets).equals(mix)


def test_target_feature_mean_applies_exponential_tilting_up_to_rate_cap(docs):
    mix = run_mixing(
        docs, {"web": 30_000.0, "code": 90_000.0}, feature_means={"grade": 0.65}
    )
    assert totals(mix, "rate") == pytest.approx(
        {"web": 30_000, "code": 90_000, "null": 0}
    )
    assert np.average(mix.grade, weights=mix.rate * mix["size"]) == pytest.approx(0.65)
    assert np.average(mix.grade, weights=mix.copies * mix["size"]) == pytest.approx(
        0.65, abs=0.03
    )
    assert mix.rate.max() == 2

    uncapped = [
        mix[(mix.source == source) & (mix.rate < 2)] for source in ("web", "code")
    ]
    web_coeffs, code_coeffs = (
        np.polyfit(rows.grade, np.log(rows.rate), 2) for rows in uncapped
    )
    assert (
        web_coeffs[:2] == pytest.approx([0, code_coeffs[1]], abs=1e-4)
        and web_coeffs[1] > 0
    )


def test_infeasible_feature_mean_raises(docs):
    with pytest.raises(ValueError, match="No rates meet"):
        run_mixing(docs, {"web": 30_000.0}, feature_means={"grade": 1.5})


def test_handles_edge_case_rows_and_targets(spark, no_broadcasts):
    targets = create_df(
        spark,
        TARGETS_SCHEMA,
        [("web", 1e9), (None, 30.0), ("books", 0.0), ("é", None), ("absent", 5.0)],
    )
    mix = repeat_copies(
        mix_sources(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
            targets,
            word_count(),
        )
    )
    expected = [
        row for row in EDGE_CASE_ROWS for _ in range({"web": 2, None: 1}.get(row[3], 0))
    ]
    assert collect_sorted_tuples(mix) == collect_sorted_tuples(
        with_conflicting_columns(documents(spark, expected))
    )
