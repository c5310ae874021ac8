"""Build shuffled training shards from raw documents using the ``hazecast.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and ``sf_dir``
is the data directory containing the labels and benchmark. All stages but the last preserve the columns of ``docs``.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm.columns import word_count
from hazecast.llm.decontamination import drop_contaminated
from hazecast.llm.mixing import mix_sources, repeat_copies
from hazecast.llm.near_duplicates import drop_near_duplicates
from hazecast.llm.quality import filter_by_quality
from hazecast.llm.queries import (
    MAX_REPEATS,
    N_SHARDS,
    read_corpus_table,
    source_targets,
)
from hazecast.llm.sharding import assign_shards, write_shards
from hazecast.session import get_spark, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Without labels, only the fixed rules apply."""
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 2x) each source, including the null source, to its target word count."""
    return repeat_copies(
        mix_sources(
            docs, source_targets, word_count(), MAX_REPEATS, identity=("doc_id", "text")
        )
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``row_number``, ``shard`` and ``slot`` to every row, including duplicates."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes Parquet to a new directory under ``output_dir``, which the next stage reads back.
    ``output_dir`` defaults to a directory on the shared checkpoint storage.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for each stage's result and for the shards"
    )
    args = parser.parse_args()
    write_shards(
        run(get_spark("corpus-pipeline"), args.data, args.output),
        f"{args.output}/shards",
    )


if __name__ == "__main__":
    main()
