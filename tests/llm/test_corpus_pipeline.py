from __future__ import annotations

import pytest

import corpus_pipeline
from orderloom.runtime.scratch import materialize, create_local_df
from tests.llm.support import DOCUMENT_SCHEMA, SYLLABLES, prose, with_extra_columns

CLEAN = [
    (doc_id, prose(doc_id, 200, lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 40)
]
# The insult and the password are synthetic test data.
TOXIC = [
    (doc_id, prose(doc_id, 200) + " grobnik", "north") for doc_id in range(200, 230)
]
WITHOUT_LANGUAGE = [(300, None, "north"), (301, "", None), (302, "1 2 3", "south")]
DUPLICATES = [
    (400, CLEAN[0][1], "north"),
    (401, CLEAN[3][1].upper() + " th", None),
    CLEAN[1],
]
WITH_SECRETS = [
    (500, prose(500, 30_000) + " password=hunter22", None),
    (None, prose(501, 200) + " token: abcdef", "north"),
]


def write_corpus(spark, data_dir, rows) -> str:
    docs = create_local_df(spark, [(*row, None, None) for row in rows], DOCUMENT_SCHEMA)
    with_extra_columns(
        docs, "toxicity", "lang_pred", "fingerprint", "length"
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int("grobnik" in (text or ""))) for doc_id, text, _ in rows[::2]]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    groups = [TOXIC, WITHOUT_LANGUAGE, DUPLICATES, [], CLEAN + WITH_SECRETS]
    data_dir = write_corpus(spark, tmp_path, sum(groups, []))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        expected = sum(groups[stage_number:], [])
        assert sorted(str(row.doc_id) for row in docs.collect()) == sorted(
            str(row[0]) for row in expected
        )
    redacted_row = docs.filter("doc_id = 500").first()
    assert redacted_row.text.endswith(
        " password=[SECRET]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    packed = corpus_pipeline.pack(spark, docs, data_dir)
    assert {row.doc_id for row in packed.collect()} == {row[0] for row in groups[-1]}


@pytest.mark.parametrize("rows", [[], CLEAN[:6]], ids=["empty", "clean"])
def test_pipeline_returns_packed_pieces(spark, tmp_path, rows):
    packed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert {row.doc_id for row in packed.collect()} == {row[0] for row in rows}
