from __future__ import annotations

import pytest

from orderloom.llm import language_id, queries
from orderloom.runtime.scratch import create_local_df
from orderloom.sources.feeds import read_input
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import get_data_dir


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(lang, prose(seed, lang=lang)) for lang in SYLLABLES for seed in range(60)]
    edge_case_rows = [
        (None, prose(1)),
        ("north", None),
        ("digits", "123"),
        *[rows[0]] * 90,
    ]
    return with_extra_columns(
        create_local_df(spark, rows + edge_case_rows, "lang string, text string"),
        "draw",
        "width",
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return language_id.train_dictionaries(labelled, dictionary_bytes=10_000)


def predict_languages(spark, dictionaries, texts) -> list[tuple]:
    predictions = language_id.identify_languages(
        with_extra_columns(make_documents(spark, texts), "lang_pred"), dictionaries
    )
    return [
        row[1:]
        for row in sorted(
            predictions.select(
                "doc_id", "lang_pred", "lang_score", "lang_rejected"
            ).collect()
        )
    ]


def test_dictionaries_are_bounded_and_ignore_order_and_duplicates(
    labelled, dictionaries
):
    assert {
        lang: len(content) for lang, content in dictionaries.items()
    } == dict.fromkeys(SYLLABLES, 10_000)
    assert (
        language_id.train_dictionaries(labelled.distinct().repartition(3), 10_000)
        == dictionaries
    )


def test_identifies_unseen_texts_of_any_length(spark, dictionaries):
    cases = [
        (lang, prose(999, n_words, lang).title())
        for lang in SYLLABLES
        for n_words in (20, 500, 50_000)
    ]
    cases.append(("south", prose(998, 1000) + prose(997, 9000, "south")))
    predictions = predict_languages(spark, dictionaries, [text for _, text in cases])
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0.5 < score < 1 for _, score, _ in predictions)


def test_rejects_low_margin_and_tied_predictions(spark, dictionaries):
    unknown_lang_text = "".join(chr(0x4E00 + i * 37 % 2000) for i in range(600))
    [(lang, score, rejected)] = predict_languages(
        spark, dictionaries, [unknown_lang_text]
    )
    assert lang in SYLLABLES and score < 0.5 and rejected
    assert predict_languages(
        spark, dict.fromkeys("ba", dictionaries["north"]), [prose(999)]
    ) == [("a", 0.0, True)]
    docs = with_extra_columns(
        make_documents(spark, [unknown_lang_text, prose(999), None]), "lang_rejected"
    )
    assert (
        collect_by_doc_id(
            language_id.drop_unidentified(docs.union(docs), dictionaries), "text"
        )
        == [prose(999)] * 2
    )


def test_only_texts_without_letters_are_undetermined(spark, dictionaries):
    undetermined = [
        prediction == ("und", 0.0, True)
        for prediction in predict_languages(spark, dictionaries, EDGE_CASE_TEXTS)
    ]
    assert undetermined == [
        not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]


def test_handles_empty_inputs_and_single_language(spark, labelled):
    assert language_id.train_dictionaries(labelled.limit(0)) == {}
    assert predict_languages(spark, {}, ["word"]) == [("und", 0.0, True)]
    assert predict_languages(spark, {"only": b"a"}, ["word"])[0][::2] == ("only", False)
    assert predict_languages(spark, {"only": b"a"}, []) == []


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    predictions = queries.language_predictions(spark, data_dir).filter("held_out")
    rows = predictions.join(
        read_input(spark, data_dir, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang_pred == row.lang for row in rows) > 0.97 * len(rows)
    assert sum(row.rejected for row in rows) < 0.02 * len(rows)
