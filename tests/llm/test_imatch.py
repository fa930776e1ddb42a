from __future__ import annotations

import math
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from orderloom.llm import imatch
from orderloom.runtime.scratch import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import executed_plan

CORPUS = [prose(seed) for seed in range(200)]
IDF_BOUNDS = {"min_idf": math.log(9.9), "max_idf": math.log(101)}


def spark_hash(data: bytes, seed: int = 42) -> int:
    return int.from_bytes(xxhash.xxh64_digest(data, seed % 2**64), signed=True)


@pytest.fixture(scope="module")
def lexicon(spark):
    return imatch.build_lexicon(make_documents(spark, CORPUS), **IDF_BOUNDS)


def similarity_scores(spark, lexicon, pairs: list[tuple[str, str]]) -> list[float]:
    left, right = (
        imatch.fingerprint_documents(make_documents(spark, texts), lexicon)
        for texts in zip(*pairs)
    )
    joined = left.join(right.toDF("doc_id", "other"), "doc_id")
    return collect_by_doc_id(
        joined.withColumn(
            "likeness", imatch.likeness(F.col("fingerprint"), F.col("other"))
        ),
        "likeness",
    )


def test_first_hash_covers_sorted_terms_within_idf_bounds(spark, lexicon):
    doc_frequencies = Counter(term for text in CORPUS for term in set(text.split()))
    lexicon_terms = {
        term for term, count in doc_frequencies.items() if 2 <= count <= 20
    }

    def compute_expected_hash(text: str) -> int:
        acc = 42
        for term_hash in sorted(
            spark_hash(term.encode()) for term in lexicon_terms & set(text.split())
        ):
            acc = spark_hash(term_hash.to_bytes(8, "little", signed=True), acc)
        return acc

    fingerprints = collect_by_doc_id(
        imatch.fingerprint_documents(make_documents(spark, CORPUS), lexicon),
        "fingerprint",
    )
    assert lexicon.size == len(lexicon_terms)
    assert [hashes[0] for hashes in fingerprints] == list(
        map(compute_expected_hash, CORPUS)
    )


def test_ignores_order_case_and_terms_outside_idf_bounds(spark, lexicon):
    variant = ", ".join(reversed(CORPUS[0].upper().split())) + " th er unheardof"
    assert similarity_scores(
        spark, lexicon, [(CORPUS[0], variant), (None, ""), ("one", "two")]
    ) == [1.0, 1.0, 0.0]


def test_similarity_decreases_as_more_words_change(spark, lexicon):
    def compute_mean_similarity(unchanged_words: int) -> float:
        variants = [
            " ".join(a.split()[:unchanged_words] + b.split()[unchanged_words:])
            for a, b in zip(CORPUS, CORPUS[1:])
        ]
        return sum(
            similarity_scores(spark, lexicon, list(zip(CORPUS, variants)))
        ) / len(variants)

    minor_edit_score, half_rewrite_score, full_rewrite_score = map(
        compute_mean_similarity, (117, 60, 0)
    )
    assert (
        minor_edit_score > 0.6
        and 0.05 < half_rewrite_score < 0.4
        and full_rewrite_score < 0.02
    )


@pytest.mark.parametrize("length", [40, 1000, 8000])
def test_detects_half_overlap_at_any_text_length(spark, length):
    halves = [
        " ".join(f"w{i}x{position}" for position in range(length // 2))
        for i in range(42)
    ]
    texts = [f"{first} {second}" for first, second in zip(halves, halves[1:])]
    lexicon = imatch.build_lexicon(make_documents(spark, texts), **IDF_BOUNDS)
    scores = similarity_scores(
        spark, lexicon, [*zip(texts, texts[1:]), *zip(texts, texts[2:])]
    )
    assert sum(map(bool, scores[:40])) >= 36 and not any(scores[40:])


@pytest.mark.parametrize(("edited_words", "least_mean"), [(1, 0.7), (10, 0.3)])
def test_detects_near_duplicates_making_up_one_third_of_corpus(
    spark, edited_words, least_mean
):
    original = prose(1000, 300).split()
    variants = [
        " ".join(
            [
                *original[:position],
                prose(2000 + position, edited_words),
                *original[position + edited_words :],
            ]
        )
        for position in range(100)
    ]
    lexicon = imatch.build_lexicon(
        make_documents(spark, CORPUS + variants), **IDF_BOUNDS
    )
    scores = similarity_scores(
        spark, lexicon, [*zip(variants, variants[1:]), *zip(variants, CORPUS)]
    )
    duplicate_scores = scores[:99]
    unrelated_scores = scores[99:]
    assert min(duplicate_scores) > max(unrelated_scores)
    assert (
        sum(duplicate_scores) / len(duplicate_scores) > least_mean
        and sum(unrelated_scores) / len(unrelated_scores) < 0.02
    )


def test_exact_duplicates_do_not_change_lexicon(spark, lexicon):
    lexicon_with_duplicates = imatch.build_lexicon(
        make_documents(spark, CORPUS + [CORPUS[0]] * 100 + CORPUS[1:8] * 2),
        **IDF_BOUNDS,
    )
    assert sorted(lexicon_with_duplicates.hashes.collect()) == sorted(
        lexicon.hashes.collect()
    )


def test_text_without_lexicon_terms_falls_back_to_all_terms(spark, lexicon):
    unseen_text = " ".join(f"unheard{i}" for i in range(40))
    pairs = [
        ("th er unheardof", "Unheardof, ER th"),
        (f"{unseen_text} one", f"{unseen_text} two"),
        ("?", "!"),
    ]
    reordered, overlapping, without_terms = similarity_scores(spark, lexicon, pairs)
    assert reordered == 1 and 0 < overlapping < 1 and without_terms == 0


def test_fingerprints_edge_case_texts_and_null_ids(spark, lexicon):
    docs = with_extra_columns(make_documents(spark, EDGE_CASE_TEXTS), "fingerprint")
    fingerprints = collect_by_doc_id(
        imatch.fingerprint_documents(docs.union(docs), lexicon), "fingerprint"
    )
    assert len(fingerprints) == len(EDGE_CASE_TEXTS)
    assert len(set(map(tuple, fingerprints))) == len(
        {text or "" for text in EDGE_CASE_TEXTS}
    )
    null_id_docs = create_local_df(
        spark, [(None, CORPUS[0]), (None, CORPUS[1])], "doc_id long, text string"
    )
    assert imatch.fingerprint_documents(null_id_docs, lexicon).count() == 2


def test_empty_input_returns_no_fingerprints(spark):
    empty_df = make_documents(spark, [])
    assert (
        imatch.fingerprint_documents(empty_df, imatch.build_lexicon(empty_df)).collect()
        == []
    )


def test_large_lexicon_shuffle_join_matches_broadcast_join(cluster, monkeypatch):
    docs = make_documents(cluster, CORPUS + EDGE_CASE_TEXTS)
    lexicon = imatch.build_lexicon(docs, **IDF_BOUNDS)
    broadcast = imatch.fingerprint_documents(docs, lexicon)
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", 0)
    shuffled = imatch.fingerprint_documents(docs, lexicon)
    assert collect_by_doc_id(shuffled, "fingerprint") == collect_by_doc_id(
        broadcast, "fingerprint"
    )
    assert not re.search("Broadcast|Python|Arrow", executed_plan(shuffled))
