"""Column expressions shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    sha2,
    shiftrightunsigned,
    transform,
    unhex,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, for use as an exact-match key."""
    return unhex(sha2(text_or_empty(), 256))


def group_key(name: str) -> Column:
    """Hash a column into a compact, null-safe join key. Nulls form their own group."""
    return xxhash64(col(name).cast("string"))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns into a deterministic tiebreaker that is independent of row order."""
    return xxhash64(
        *(df[f"`{name.replace('`', '``')}`"].cast("string") for name in df.columns)
    )


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda x: body(x))[0]
