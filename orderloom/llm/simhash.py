"""Near-duplicate document detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.batches import map_batches
from orderloom.llm.columns import null_to_empty, temp_column_name
from orderloom.llm.hamming_links import find_hamming_edges
from orderloom.operators.graph import connected_components
from orderloom.operators.joins import join_dimension
from orderloom.runtime.scratch import materialize

_HASH_SEED = 42
# Shingles per batch, capped so that the per-bit counts fit in uint16.
_VOTE_BATCH_SIZE = 65_535


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of a non-null text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and the text is split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words hashes to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value, shingle_words) for value in texts.to_pylist()],
            pa.int64(),
        )

    return map_batches(text.cast("binary"), fingerprint_batch, "long")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while batch := b"".join(itertools.islice(hashes, _VOTE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated
    before the search, and each task searches about ``shard_size`` at a time. Null and empty texts have
    fingerprint zero and are matched normally. Duplicate rows are preserved. Rows with a null ID are
    grouped but never supply the ``component_id``, so it is null for a group with only null IDs.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = materialize(
        _cluster_fingerprints(fingerprints, max_distance, shard_size)
    )
    component_ids = clusters.groupBy("component").agg(
        F.min(_extract_doc_id(F.col("identity"))).alias("component_id")
    )
    component_lookup = join_dimension(
        clusters.drop("identity"),
        component_ids,
        ["component"],
        spread_by=["fingerprint"],
    )
    labelled = join_dimension(
        fingerprints,
        materialize(component_lookup),
        ["fingerprint"],
        spread_by=["identity"],
    )
    return labelled.select(
        _extract_doc_id(F.col("identity")).alias("doc_id"),
        "fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest ID is kept, with nulls ordered last. Ties on ID and text are broken
    arbitrarily. Texts are shuffled at most once, and not at all if there are no duplicate rows and
    the keys to drop fit within the session's broadcast threshold.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    drop_keys, has_duplicates = _find_duplicates_to_drop(
        fingerprints, _cluster_fingerprints(fingerprints, max_distance, shard_size)
    )
    key_col = temp_column_name()
    drop_col = temp_column_name()
    row_num_col = temp_column_name()
    # Match the materialized nullable type so the join needs no implicit cast and reuses the window's partitioning.
    keyed = docs.withColumn(
        key_col, _row_identity().cast(drop_keys.schema["identity"].dataType)
    )
    if has_duplicates:
        # Each task emits only its first row per key before the shuffle, so heavy duplication causes no skew.
        row_num = F.row_number().over(
            Window.partitionBy(key_col).orderBy(F.col("text").isNull())
        )
        keyed = keyed.withColumn(row_num_col, row_num).filter(F.col(row_num_col) == 1)
    # Avoid an anti join: Spark would push it below the window, where rows are not yet deduplicated.
    drop_flags = drop_keys.select(
        F.col("identity").alias(key_col), F.lit(True).alias(drop_col)
    )
    return (
        keyed.join(drop_flags, key_col, "left")
        .filter(F.col(drop_col).isNull())
        .drop(key_col, drop_col, row_num_col)
    )


def _find_duplicates_to_drop(
    fingerprints: DataFrame, clusters: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the materialized keys of non-canonical rows, and whether any row key occurs more than once."""
    canonical_keys = clusters.groupBy("component").agg(
        F.min("identity").alias("identity")
    )
    key_counts = fingerprints.groupBy("identity").count()
    return (
        materialize(key_counts.join(canonical_keys, "identity", "anti")),
        not key_counts.filter("count > 1").isEmpty(),
    )


def _row_identity() -> Column:
    """Build a row key that disambiguates null or duplicate IDs by text hash and sorts null IDs last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        F.zeroifnull(doc_id).alias("id"),
        F.xxhash64(null_to_empty()).alias("text_hash"),
    )


def _extract_doc_id(row_key: Column) -> Column:
    return F.when(~row_key["unnamed"], row_key["id"])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(null_to_empty(), shingle_words)
    return materialize(
        docs.select(_row_identity().alias("identity"), fingerprint.alias("fingerprint"))
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its ``component`` and minimum ``identity``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    components = connected_components(
        find_hamming_edges(distinct, max_distance, shard_size)
    )
    joined = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))
