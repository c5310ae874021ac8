"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import create_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

SYLLABLES = {
    "aa": ("ta", "ki", "mo", "ru", "ne", "sa", "lo", "pi"),
    "bb": ("sch", "ung", "ei", "ber", "zü", "kt", "en", "ne"),
    "cc": ("да", "ко", "ми", "ну", "ле", "ст", "ра", "во"),
}

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "id",
        "number",
        "digest",
        "node",
        "bucket",
        "tokens",
        "rate",
        "copies",
        "document",
        "measures",
    ),
    *(
        "kept",
        "label",
        "count",
        "shard",
        "slot",
        "toxicity",
        "language",
        "stratum",
        "fingerprint",
        "a.b",
        "c`d",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text(-1, 60_000)

EDGE_CASE_ROWS = [
    (9001, None, "aa", "web"),
    (9002, "", None, None),
    (9003, " \n\t ", "aa", "web"),
    (None, generate_text(-2, 30), "aa", None),
    (None, None, None, None),
    (9004, LONG_TEXT, "aa", "books"),
    *[(9005, generate_text(-3, 40), "aa", "web")] * 3,
    (9005, generate_text(-4, 40), None, "web"),
    (9006, "😀 İ ß x" + "y" * 50_000, "bb", "é"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def numbered(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts, first_id)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
