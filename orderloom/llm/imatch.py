"""I-Match document fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004).

Very common and very rare terms are uninformative, so the lexicon only includes terms within an
inverse document frequency (IDF) range. Changing one term changes the full-lexicon hash, but not the
hash of a subset that excludes the term. Large subsets therefore detect near-duplicates, and small ones
detect partial overlap. Texts with low lexicon coverage are hashed using all their terms. Only built-in
Spark functions are used.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import let, null_to_empty, temp_column_name, extract_terms
from orderloom.llm.copies import count_distinct_texts, weight_duplicates
from orderloom.operators.joins import join_dimension
from orderloom.runtime.scratch import materialize_with_count

# Number of times the lexicon is halved to form each subset. The first subset is the full lexicon.
# Overlap is detected by subsets containing about one term of a text, so each text length needs several subsets.
SUBSET_HALVINGS = (0, *[1] * 2, *[2] * 3, *[3] * 5, *sorted([*range(4, 15)] * 7))
# Subsets with at least this many halvings share a pool pre-filtered on these bits, so they scan fewer terms.
_POOLED_HALVINGS, _POOL_BITS = 7, range(59, 63)
# About 50 MB as a hash table.
MAX_BROADCAST_TERMS = 1_000_000


class Lexicon(NamedTuple):
    """Materialised 64-bit hashes (column ``term``) of the terms in the IDF range, and their count."""

    hashes: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(2000)
) -> Lexicon:
    """Build a lexicon of terms in ``text`` whose IDF, ln(texts / texts with the term), is within the range.

    Exact duplicates count once. Regardless of corpus size, the lexicon has at most e ** max_idf
    times as many terms as the average text.
    """
    texts = weight_duplicates(docs)
    occurrences = texts.rows.select(
        "weight", F.explode(extract_terms(F.col("text"))).alias("term")
    )
    frequencies = occurrences.groupBy(F.xxhash64("term").alias("term")).agg(
        count_distinct_texts(F.col("weight")).alias("count")
    )
    lexicon_df = frequencies.filter(
        F.log(texts.text_count / F.col("count")).between(min_idf, max_idf)
    )
    return Lexicon(*materialize_with_count(lexicon_df.select("term")))


def fingerprint_documents(
    docs: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str] = ("doc_id",),
    halvings: Sequence[int] = SUBSET_HALVINGS,
    min_terms: int = 5,
    seed: int = 0,
    min_coverage: float = 0.1,
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of each full text: one hash of its sorted terms per lexicon subset.

    The hash is null for a subset containing none of the text's terms. If the lexicon covers fewer than
    ``min_terms`` of a text's terms, or a fraction below ``min_coverage``, the same subset filters are
    applied to all its terms. This fallback handles short texts, and near-duplicates so frequent that
    their shared terms fall outside the IDF range, leaving only their edits. If a text has no terms, the
    first hash is the text hash and the rest are null. Null text is treated as empty. Rows are
    deduplicated by keys and text, and null keys are treated as ordinary values.
    """
    text_hash_col, all_terms_col, term_col, matched_col = (
        temp_column_name() for _ in range(4)
    )
    term_hashes = F.transform(
        extract_terms(null_to_empty()), lambda word: F.xxhash64(word)
    )
    texts = docs.select(
        *keys,
        F.xxhash64(null_to_empty()).alias(text_hash_col),
        term_hashes.alias(term_col),
    )
    # Only the first exploded row of each text carries the full term list.
    occurrences = texts.select(
        *keys,
        text_hash_col,
        F.inline_outer(F.arrays_zip(term_col, F.array(term_col))).alias(
            term_col, all_terms_col
        ),
    )
    lexicon_df = lexicon.hashes.select(
        F.col("term").alias(term_col), F.col("term").alias(matched_col)
    )
    if lexicon.size <= MAX_BROADCAST_TERMS:
        joined_df = occurrences.join(F.broadcast(lexicon_df), term_col, "left")
    else:
        joined_df = join_dimension(
            occurrences, lexicon_df, [term_col], "left", spread_by=keys
        )
    # Always keep each text's first row so that texts with no lexicon matches are not dropped.
    filtered_df = joined_df.filter(
        F.col(matched_col).isNotNull() | F.col(all_terms_col).isNotNull()
    )
    grouped_df = filtered_df.groupBy(*keys, text_hash_col).agg(
        F.collect_set(matched_col).alias(matched_col),
        F.first(all_terms_col, ignorenulls=True).alias(all_terms_col),
    )
    has_coverage = (F.size(matched_col) >= min_terms) & (
        F.size(matched_col) >= min_coverage * F.size(all_terms_col)
    )
    terms_df = grouped_df.withColumn(
        term_col,
        F.sort_array(
            F.when(has_coverage, F.col(matched_col)).otherwise(F.col(all_terms_col))
        ),
    )
    hashes = _subset_hashes(F.col(term_col), halvings, random.Random(seed))
    fallback_hashes = [
        F.col(text_hash_col),
        *[F.lit(None).cast("long")] * (len(halvings) - 1),
    ]
    fingerprint = F.when(F.size(term_col) > 0, hashes).otherwise(
        F.array(*fallback_hashes)
    )
    return terms_df.select(*keys, fingerprint.alias("fingerprint"))


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching subset hashes in two fingerprints, ignoring subsets where both are null."""
    matches = F.zip_with(
        left, right, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    matched = F.filter(matches, lambda is_match: is_match)
    compared = F.array_compact(matches)
    return F.zeroifnull(F.try_divide(F.size(matched), F.size(compared)))


def _subset_hashes(
    sorted_terms: Column, halvings: Sequence[int], rng: random.Random
) -> Column:
    """Hash each subset, selecting the terms whose hashes match a random bit pattern with one bit per halving."""

    def filter_by_bits(source: Column, bits: Sequence[int]) -> Column:
        mask = sum(1 << bit for bit in bits)
        pattern = rng.getrandbits(63) & mask
        return F.filter(source, lambda term: term.bitwiseAND(mask) == pattern)

    def sample_subset(pool: Column, n_halvings: int) -> Column:
        source, n_bits = (
            (pool, n_halvings - len(_POOL_BITS))
            if n_halvings >= _POOLED_HALVINGS
            else (sorted_terms, n_halvings)
        )
        return filter_by_bits(source, rng.sample(range(_POOL_BITS.start), n_bits))

    subsets = let(
        filter_by_bits(sorted_terms, _POOL_BITS),
        lambda pool: F.array(*(sample_subset(pool, n) for n in halvings)),
    )
    return F.transform(
        subsets, lambda subset: F.when(F.size(subset) > 0, F.xxhash64(subset))
    )
