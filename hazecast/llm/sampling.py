"""Size-limited, deterministic sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from hazecast.llm.columns import uniform, text_or_empty
from hazecast.llm.frames import materialize_lookup
from hazecast.session import materialize


def fingerprint_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return each text's ``fingerprint`` and ``n_bytes``, so labels can be joined without shuffling the full text."""
    return docs.select(
        xxhash64(text_or_empty()).alias("fingerprint"),
        octet_length(text_or_empty()).alias("n_bytes"),
        *extra_cols
    )


def sample_labelled(
    docs: DataFrame, fingerprints: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts from ``docs`` as ``(fingerprint, label, text)``, subject to both limits.

    ``fingerprints`` is the output of ``fingerprint_texts`` with a ``label`` column. The byte budget is split about
    evenly across labels, and a rare label's unused share goes to the others. The text that crosses ``max_bytes`` is
    the last one included. The sample depends only on texts and labels, and only sampled texts are shuffled.
    """
    deduped_df = materialize(
        fingerprints.select("fingerprint", "n_bytes", "label").dropna().distinct()
    )
    label_totals = materialize_lookup(
        deduped_df.groupBy("label").agg(F.sum("n_bytes").alias("label_bytes"))
    )
    ranked_df = deduped_df.join(label_totals, "label").withColumn(
        "turn", uniform("fingerprint") * col("label_bytes")
    )

    sort_cols = ("turn", "fingerprint", "label")
    bytes_before = F.sum("n_bytes").over(Window.orderBy(*sort_cols)) - col("n_bytes")
    candidates = (
        ranked_df.orderBy(*sort_cols)
        .limit(max_rows)
        .withColumn("bytes_before", bytes_before)
    )
    sampled_keys = materialize(
        candidates.filter(col("bytes_before") < max_bytes).select(
            "fingerprint", "label"
        )
    )

    texts = docs.select(
        xxhash64(text_or_empty()).alias("fingerprint"), text_or_empty().alias("text")
    )
    sample_df = texts.join(broadcast(sampled_keys), "fingerprint")
    return sample_df.select(
        "fingerprint", "label", make_valid_utf8("text").alias("text")
    ).distinct()
