from __future__ import annotations

import functools
import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import bpe, queries
from orderloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from orderloom.runtime.scratch import create_local_df
from orderloom.sources.feeds import read_input
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    with_extra_columns,
)
from tests.support import get_data_dir

both_vocabularies = pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
FRAGMENTS = [
    *" \n\t\r\x0b\x1f\x85\xa0\u2003\u3000'.!=<0aAbsΣİé\u0301😀漢",
    "  ",
    "'ll",
    "abab",
    "<|endoftext|>",
]


@functools.cache
def tokenizers_of(name: str) -> tuple[bpe.Encoder, Tokenizer]:
    vocabulary = bpe.load_vocabulary(name)
    return bpe.Encoder(vocabulary), Tokenizer.from_str(json.dumps(vocabulary))


def reference_token_ids(name: str, texts: list[str | None]) -> list[bytes]:
    encodings = tokenizers_of(name)[1].encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]


@both_vocabularies
@settings(max_examples=150)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=20,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    assert tokenizers_of(name)[0](
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(name, texts)


@both_vocabularies
def test_common_characters_match_reference_in_multiple_contexts(name):
    texts = [
        f"{char}a{char} {char}{char}\n 1{char}'S.{char}  "
        for char in map(chr, range(0x3100))
    ]
    assert tokenizers_of(name)[0](pa.array(texts)).to_pylist() == reference_token_ids(
        name, texts
    )


def test_edge_case_texts_round_trip(spark):
    vocabulary = bpe.load_vocabulary(BYTE_VOCABULARY)
    texts = [*EDGE_CASE_TEXTS, "a  <|endoftext|>b"]
    encoded = bpe.encode(
        with_extra_columns(make_documents(spark, texts), "token_ids", "decoded"),
        vocabulary,
    )
    assert collect_by_doc_id(encoded, "token_ids") == reference_token_ids(
        BYTE_VOCABULARY, texts
    )
    assert collect_by_doc_id(bpe.decode(encoded, vocabulary), "decoded") == [
        text or "" for text in texts
    ]
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    id_lists = [
        [50256, 60_000, 0],
        *np.random.default_rng(0).integers(0, 400, (50, 30)).tolist(),
    ]
    packed = [None, *(np.array(ids, "<u4").tobytes() for ids in id_lists)]
    encoded = create_local_df(spark, enumerate(packed), "doc_id long, token_ids binary")
    expected = tokenizers_of(BYTE_VOCABULARY)[1].decode_batch(
        [[], *id_lists], skip_special_tokens=False
    )
    assert (
        collect_by_doc_id(
            bpe.decode(encoded, bpe.load_vocabulary(BYTE_VOCABULARY)), "decoded"
        )
        == expected
    )


def test_unsupported_tokenizer_config_raises():
    with pytest.raises(ValueError, match="supported"):
        bpe.Encoder(
            {**bpe.load_vocabulary(BYTE_VOCABULARY), "normalizer": {"type": "NFKC"}}
        )


def test_round_trip_report_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    texts = collect_by_doc_id(read_input(spark, data_dir, "documents"), "text")
    expected = [
        (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in zip(texts, reference_token_ids(BYTE_VOCABULARY, texts))
    ]
    assert [
        row[1:] for row in sorted(queries.token_round_trip(spark, data_dir).collect())
    ] == expected
