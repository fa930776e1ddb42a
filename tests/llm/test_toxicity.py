from __future__ import annotations

import pytest

from orderloom.llm import copies, queries, toxicity
from orderloom.runtime.scratch import create_local_df
from orderloom.sources.feeds import read_input
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import get_data_dir

# Synthetic insults. Every fifth text contains one.
INSULTS = ["Grobnik", "snarfle", "VEXTUB!"]
# A long synthetic toxic text: one insult among non-toxic filler words.
LONG_TOXIC_TEXT = " ".join(f"filler{i}" for i in range(2500)) + " grobnik"


def text_of(number: int) -> str:
    return prose(number, 60) + (f" {INSULTS[number % 3]}" if number % 5 == 0 else "")


def train(spark, **options) -> toxicity.ToxicityModel:
    docs = with_extra_columns(
        make_documents(spark, [*map(text_of, range(1200)), None]),
        "confirmed",
        "bag",
        "features",
    )
    positive_ids = create_local_df(
        spark, zip([*range(0, 1200, 10), 0, None, -1]), "doc_id long"
    )
    return toxicity.train_toxicity_model(docs, positive_ids, prior=0.2, **options)


@pytest.mark.parametrize(
    "options", [{}, {"bag_size": 300, "max_positives": 90}], ids=["one bag", "bounded"]
)
def test_unlabelled_toxic_texts_are_not_learned_as_negatives(cluster, options):
    held_out_seeds = range(5000, 5300)
    scored = toxicity.score_toxicity(
        make_documents(cluster, map(text_of, held_out_seeds)), train(cluster, **options)
    )
    scores = collect_by_doc_id(scored, "toxicity")
    assert all(
        score > 0.8 if seed % 5 == 0 else score < 0.2
        for seed, score in zip(held_out_seeds, scores)
    )


def train_with_long_texts(spark, long_toxic_texts: list[str]) -> toxicity.ToxicityModel:
    texts = [*map(text_of, range(1200)), *long_toxic_texts]
    positive_ids = create_local_df(
        spark, zip([*range(0, 1200, 10), *range(1200, len(texts), 2)]), "doc_id long"
    )
    return toxicity.train_toxicity_model(
        make_documents(spark, texts),
        positive_ids,
        prior=(240 + len(long_toxic_texts)) / len(texts),
    )


def assert_drops_only_toxic(spark, model: toxicity.ToxicityModel) -> None:
    held_out_docs = make_documents(
        spark, [*map(text_of, range(5000, 5300)), LONG_TOXIC_TEXT]
    )
    assert collect_by_doc_id(toxicity.drop_toxic(held_out_docs, model), "doc_id") == [
        doc_id for doc_id in range(300) if doc_id % 5
    ]


@pytest.mark.parametrize(
    "broadcast_texts", [copies.MAX_BROADCAST_TEXTS, 0], ids=["broadcast", "shuffled"]
)
def test_training_deduplicates_long_toxic_texts(cluster, monkeypatch, broadcast_texts):
    monkeypatch.setattr(copies, "MAX_BROADCAST_TEXTS", broadcast_texts)
    model = train_with_long_texts(cluster, [LONG_TOXIC_TEXT] * 300)
    assert not any(term.startswith("filler") for term in model.weights)
    assert_drops_only_toxic(cluster, model)


def test_learns_insults_despite_many_more_predictive_terms(spark):
    model = train_with_long_texts(
        spark, [f"{LONG_TOXIC_TEXT} post{i}" for i in range(300)]
    )
    assert_drops_only_toxic(spark, model)


def test_detects_unseen_inflection_by_stem(spark):
    # Each inflection of the synthetic insult occurs only once.
    suffixes = [first + second for first in "abcdefghijkl" for second in "mnopqrstuv"]
    texts = [
        prose(i, 60) + ("" if i % 5 else f" grobnik{suffixes[i // 5]}")
        for i in range(600)
    ]
    positive_ids = create_local_df(spark, zip(range(0, 600, 10)), "doc_id long")
    model = toxicity.train_toxicity_model(
        make_documents(spark, texts), positive_ids, prior=0.2
    )
    held_out_docs = make_documents(
        spark,
        [f"{prose(7000, 60)} {word}" for word in ("grobnikzz", "grobnikology", "grob")],
    )
    assert collect_by_doc_id(toxicity.drop_toxic(held_out_docs, model), "doc_id") == [
        1,
        2,
    ]


def test_long_texts_get_bounded_length_allowance(spark):
    model = toxicity.ToxicityModel({"grobnik*": 6.0}, -4.0, allowance=3.0)
    texts = [
        "grobniks",
        f"{prose(1, 5000)} grobniks",
        f"{prose(1, 50_000)} grobniks grobniky grobniken",
    ]
    assert collect_by_doc_id(
        toxicity.drop_toxic(make_documents(spark, texts), model), "doc_id"
    ) == [1]


def test_scores_full_text_and_treats_edge_cases_as_non_toxic(spark):
    model = toxicity.ToxicityModel({"grobnik": 8.0}, -4.0)
    docs = with_extra_columns(
        make_documents(spark, [prose(1, 50_000) + " (GROBNIK)", *EDGE_CASE_TEXTS]),
        "toxicity",
    )
    scores = collect_by_doc_id(toxicity.score_toxicity(docs, model), "toxicity")
    assert scores == pytest.approx([0.982] + [0.018] * len(EDGE_CASE_TEXTS), abs=1e-3)
    assert collect_by_doc_id(
        toxicity.drop_toxic(docs.union(docs), model), "toxicity"
    ) == ["clutter"] * 2 * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(0, 0), (1, None)], 0), ([(0, 1), (1, 1)], 1), ([(0, 0), (9, 1)], 0.5)],
)
def test_scores_fall_back_to_prior_without_training_signal(spark, labels, score):
    docs = make_documents(spark, ["one", "two"])
    model = toxicity.train_from_labels(
        docs, create_local_df(spark, labels, "doc_id long, toxic int")
    )
    assert collect_by_doc_id(
        toxicity.score_toxicity(docs, model), "toxicity"
    ) == pytest.approx([score] * 2, abs=1e-6)


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_data_dir("sf0.1")
    labels = read_input(spark, data_dir, "labels")
    scored = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rate_by_label = dict(scored.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.02
