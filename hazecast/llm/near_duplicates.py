"""Detect near-duplicate documents with a MinHash LSH self-join on the Jaccard similarity of word n-grams.

1. Deduplicate identical texts into one node, so a group of exact duplicates costs the same as one document.
2. Shuffle nodes by band hash. A bucket with multiple nodes is identified by its lowest node ID, the leader.
3. Group buckets with the same leader into a cell, so a text is shuffled once per leader, not per band or pair.
4. Split large cells into blocks. Each pair of blocks is a tile of bounded size, which spreads skewed buckets
   across the cluster without dropping candidate pairs.
5. Verify each tile's candidates against their full n-gram sets. A pair that shares multiple buckets is assigned to
   the cell with the lowest leader, so it is verified and counted exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from hazecast.llm.batches import as_lists, map_texts
from hazecast.llm.columns import row_hash, text_digest, text_or_empty
from hazecast.llm.frames import connected_components, materialize_lookup
from hazecast.llm.minhash import LshConfig, band_hashes, jaccard_matrix
from hazecast.session import materialize

_NO_LEADER = 2**63 - 1
_TILE_KEY = ("leader", "low", "high")

# Sized so that a slice's n-grams stay in the CPU cache while all hash functions are applied.
_SIGNATURE_SLICE_BYTES = 512 * 1024


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking documents whose lowercased word n-gram sets have Jaccard similarity >= ``threshold``.

    There are no false positives. A pair at the threshold is found with probability ``recall``, and more similar
    pairs with higher probability. A text with fewer than ``n`` words is a single n-gram, so all texts without words,
    including nulls, are linked. ``block_texts`` and ``block_bytes`` bound the mean block size and do not affect
    the result.
    """

    threshold: float = 0.8
    n: int = 5
    recall: float = 0.9999
    max_hashes: int = 256
    block_texts: int = 400
    block_bytes: int = 2 * 1024**2

    @property
    def banding(self) -> LshConfig:
        return LshConfig.for_recall(self.threshold, self.recall, self.max_hashes)


def _distinct_texts(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return one ``node`` per distinct text, with its ``digest``, lowest ``doc_id``, ``copies`` and LSH ``buckets``."""
    banding = config.banding

    def compute_buckets(texts: pa.Array) -> pa.Array:
        return as_lists(
            band_hashes(texts, config.n, banding).ravel(),
            np.arange(len(texts) + 1) * banding.bands,
        )

    hashed_docs = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        octet_length(text_or_empty()).alias("n_bytes"),
        map_texts(compute_buckets, "array<long>", _SIGNATURE_SLICE_BYTES).alias(
            "buckets"
        ),
    )
    grouped_by_text = hashed_docs.groupBy("digest", "n_bytes", "buckets")
    texts = grouped_by_text.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return materialize(texts.withColumn("node", monotonically_increasing_id()))


def _find_candidates(texts: DataFrame, n_bands: int) -> DataFrame:
    """Return the nodes that share a bucket with another node, with their bucket ``leaders`` indexed by band."""
    entries = texts.select("node", posexplode("buckets").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    shared = entries.join(
        materialize_lookup(buckets.filter(col("size") > 1).drop("size")), "bucket"
    )
    by_band = shared.groupBy("node").agg(
        map_from_entries(collect_list(struct("band", "leader"))).alias("led_by")
    )
    leaders = array(
        *(coalesce(col("led_by")[band], lit(_NO_LEADER)) for band in range(n_bands))
    )
    candidates = texts.join(by_band, "node")
    return materialize(
        candidates.select(
            "node", "digest", "doc_id", "copies", "n_bytes", leaders.alias("leaders")
        )
    )


def _assign_tiles(
    docs: DataFrame, candidates: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Join each candidate to its text and replicate it to every tile ``(leader, low, high)`` containing its block."""
    cell_leader = explode(array_distinct(array_remove("leaders", _NO_LEADER))).alias(
        "leader"
    )
    load = greatest(col("n_bytes") / config.block_bytes, lit(1 / config.block_texts))
    cell_sizes = (
        candidates.select("n_bytes", cell_leader)
        .groupBy("leader")
        .agg(ceil(F.sum(load)).alias("n_blocks"))
    )
    large_cells = materialize_lookup(cell_sizes.filter(col("n_blocks") > 1))

    all_texts = docs.select(
        text_digest().alias("digest"), make_valid_utf8(text_or_empty()).alias("text")
    )
    # Deduplicate before any shuffle. If the candidates can be broadcast, Catalyst pushes the semi join down first.
    unique_texts = all_texts.groupBy("digest").agg(any_value("text").alias("text"))
    texts = unique_texts.join(
        materialize_lookup(candidates.select("digest")), "digest", "left_semi"
    )
    n_blocks = coalesce("n_blocks", lit(1))
    return (
        texts.join(candidates, "digest")
        .select("node", "doc_id", "copies", "leaders", "text", cell_leader)
        .join(large_cells, "leader", "left")
        .withColumn("block", pmod(xxhash64("node"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("n_blocks", "other")
    )


def _find_tile_links(
    key: tuple, tile: pa.Table, config: JaccardJoinConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two row indices and the similarity of each link assigned to this tile."""
    leader, low, high = (part.as_py() for part in key)
    block = tile["block"].to_numpy()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    left_leaders = leaders[left, None, :]
    is_shared = left_leaders == leaders[right]
    is_owned = (is_shared & (left_leaders == leader)).any(axis=2) & ~(
        is_shared & (left_leaders < leader)
    ).any(axis=2)
    i, j = np.nonzero(np.triu(is_owned, 1) if low == high else is_owned)
    similarity = (
        jaccard_matrix(tile["text"].combine_chunks(), config.n, left, right)[i, j]
        if len(i)
        else np.empty(0)
    )
    is_linked = similarity >= config.threshold
    return left[i[is_linked]], right[j[is_linked]], similarity[is_linked]


def _label_components(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each row with the lowest node in its connected component, given links between rows ``src`` and ``dst``."""
    labels = nodes.copy()
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels


def _verify_candidates(
    docs: DataFrame,
    texts: DataFrame,
    config: JaccardJoinConfig,
    tile_fn: Callable,
    schema: str,
) -> DataFrame:
    tiles = _assign_tiles(docs, _find_candidates(texts, config.banding.bands), config)
    # Range partitioning balances tiles by size; hash partitioning would give some tasks several full tiles.
    return (
        tiles.repartitionByRange(*_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(tile_fn, schema)
    )


def similar_pairs(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return one ``(left_id, right_id, jaccard)`` row per linked pair of distinct texts.

    Each text is identified by the lowest ``doc_id`` among its exact duplicates. The lower or null ID is on the left.
    """

    def list_links(key: tuple, tile: pa.Table) -> pa.Table:
        src, dst, similarity = _find_tile_links(key, tile, config)
        return pa.table(
            {
                "a": tile["doc_id"].take(src),
                "b": tile["doc_id"].take(dst),
                "jaccard": similarity,
            }
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    links = _verify_candidates(
        docs,
        _distinct_texts(docs, config),
        config,
        list_links,
        f"a {id_type}, b {id_type}, jaccard double",
    )
    ids = sort_array(array("a", "b"))
    return links.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard")


def _linked_texts(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the class of each text that has an exact or near duplicate, keyed by ``digest``.

    Links are aggregated within each tile, so individual pairs are never shuffled.
    """

    def aggregate_links(key: tuple, tile: pa.Table) -> pa.Table:
        src, dst, _ = _find_tile_links(key, tile, config)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = (
            np.bincount(src, copies[dst], len(tile))
            + np.bincount(dst, copies[src], len(tile))
        ).astype(np.int64)
        summary = {
            "node": nodes,
            "anchor": _label_components(nodes, src, dst),
            "partners": degrees,
        }
        return pa.table({name: values[degrees > 0] for name, values in summary.items()})

    texts = _distinct_texts(docs, config)
    summaries = materialize(
        _verify_candidates(
            docs,
            texts,
            config,
            aggregate_links,
            "node long, anchor long, partners long",
        )
    )
    components = connected_components(
        summaries.select(col("node").alias("a"), col("anchor").alias("b"))
    )
    degrees = summaries.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked = texts.join(degrees.join(components, "node"), "node", "left").select(
        "digest",
        "copies",
        col("doc_id").alias("text_id"),
        coalesce("component", "node").alias("component"),
        (zeroifnull("partners") + col("copies") - 1).alias("n_links"),
    )
    linked = materialize(linked.filter(col("n_links") > 0))
    canonical = F.min(struct(col("text_id").isNull(), "text_id", "digest"))
    classes = linked.groupBy("component").agg(
        canonical["text_id"].alias("class_id"),
        canonical["digest"].alias("first_digest"),
        F.sum("copies").alias("class_size"),
    )
    is_canonical = (col("digest") == col("first_digest")).alias("is_first")
    classified = linked.join(materialize_lookup(classes), "component")
    return classified.select(
        "digest", "text_id", "class_id", "class_size", "n_links", is_canonical
    )


def near_duplicate_classes(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``text_id`` for each input row.

    A class is a connected component of linked rows, identified by its lowest ``doc_id``. ``n_links`` counts the
    other rows a row is linked to, including exact duplicates. ``text_id`` identifies its text in ``similar_pairs``.
    ``class_id`` and ``text_id`` are null only if every ``doc_id`` they are chosen from is null.
    """
    rows = docs.select("doc_id", text_digest().alias("digest"))
    return rows.join(
        materialize_lookup(_linked_texts(docs, config)), "digest", "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        zeroifnull("n_links").alias("n_links"),
        coalesce("text_id", "doc_id").alias("text_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep exactly one row per class: the one with the lowest ``doc_id`` (nulls last), breaking ties by content."""
    duplicate_ids = docs.groupBy("doc_id").count().filter(col("count") > 1)
    linked = _linked_texts(docs, config)
    canonical = linked.filter("is_first").join(
        duplicate_ids, col("class_id").eqNullSafe(col("doc_id")), "left"
    )
    canonical = materialize(
        canonical.select(
            "digest", "class_id", col("count").isNull().alias("id_decides")
        )
    )
    dedup_lookup = materialize_lookup(
        canonical.unionByName(
            linked.filter("NOT is_first").select("digest"), allowMissingColumns=True
        )
    )

    rows = docs.select(
        struct("*").alias("row"),
        text_digest().alias("digest"),
        row_hash(docs).alias("tie"),
    )
    has_lowest_id = col("row.doc_id").eqNullSafe(col("class_id"))
    flagged_rows = rows.join(
        dedup_lookup.withColumn("linked", lit(True)), "digest", "left"
    )
    untied_rows = flagged_rows.filter(
        col("linked").isNull() | (col("id_decides") & has_lowest_id)
    )
    # Full rows only need a tie-breaking shuffle when several of them share the lowest ID.
    tied_rows = rows.join(
        materialize_lookup(canonical.filter("NOT id_decides")), "digest"
    ).filter(has_lowest_id)
    resolved_ties = tied_rows.groupBy("digest").agg(min_by("row", "tie").alias("row"))
    return untied_rows.select("row.*").union(resolved_ties.select("row.*"))
