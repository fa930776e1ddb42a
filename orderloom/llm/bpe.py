"""Byte-pair encoding and decoding that uses ``tokenizers`` vocabularies and matches that library's output.

Token ids are stored as binary, four little-endian bytes each. Training jobs read this format
directly, and Spark can slice, concatenate and hash it without a Python UDF.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    MEGABYTE,
    concat_ranges,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
)
from orderloom.llm.columns import null_to_empty
from orderloom.llm.pair_index import MergeTable, apply_merges
from orderloom.llm.pretokenizing import (
    CHAR_TO_BYTE,
    PreTokenizer,
    split_into_words,
    token_bytes,
)

ID_TYPE = np.dtype("<u4")
# Each distinct word is encoded once per batch, so larger batches save work but need more memory.
_BATCH_BYTES = 8 * MEGABYTE


def load_vocabulary(file_name: str, directory: str | None = None) -> Mapping:
    """Load a tokenizer JSON file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return json.loads(
        Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
            encoding="utf-8"
        )
    )


class Encoder:
    """Encodes a batch of texts by applying BPE merges to all its distinct pre-tokenized pieces at once."""

    def __init__(self, vocabulary: Mapping):
        model = vocabulary["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(
                "only BPE that applies all its merges, without a subword prefix, is supported"
            )
        ids = model["vocab"]
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._pre_tokenizer = PreTokenizer(vocabulary)
        self._merges = MergeTable(
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]])
        )
        self._inner_ids = np.array([ids[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [ids[char + (model["end_of_word_suffix"] or "")] for char in alphabet],
            np.int32,
        )
        self._special_ids = {
            token["content"]: pack_id(token["id"])
            for token in vocabulary["added_tokens"]
        }

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = split_into_words(texts)
        words = words.dictionary_encode()
        piece_lists = self._pre_tokenizer.pieces(words.dictionary)
        pieces = piece_lists.flatten().dictionary_encode()
        encoded_words = concat_ranges(
            self._encode_pieces(pieces.dictionary).take(pieces.indices),
            piece_lists.offsets,
        )
        return concat_ranges(encoded_words.take(words.indices), word_offsets).cast(
            pa.binary()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pieces)
        symbols = self._inner_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids[data[last_indices]]
        tokens, bounds = apply_merges(symbols, offsets, self._merges)
        merged = unflatten_bytes(tokens.astype(ID_TYPE), bounds * ID_TYPE.itemsize)
        special_indices = pc.index_in(
            pieces, pa.array(self._special_ids.keys(), pieces.type)
        )
        return pc.coalesce(
            pa.array(self._special_ids.values(), merged.type).take(special_indices),
            merged,
        )


class Decoder:
    """Decodes a batch of packed token ids."""

    def __init__(self, vocabulary: Mapping):
        word_suffix = (vocabulary["model"]["end_of_word_suffix"] or " ").encode()
        id_to_bytes = {
            token_id: token_bytes(token)
            for token, token_id in vocabulary["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode()
            for token in vocabulary["added_tokens"]
        }
        # Out-of-range ids map to an empty sentinel entry after the last id.
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._tokens = pa.array([token.replace(word_suffix, b" ") for token in tokens])

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        ids = np.minimum(data.view(ID_TYPE), len(self._tokens) - 1)
        texts = concat_ranges(self._tokens.take(ids), offsets // ID_TYPE.itemsize)
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode(docs: DataFrame, vocabulary: Mapping) -> DataFrame:
    """Add packed ``token_ids`` for each ``text``, without truncation or a shuffle. Null and empty texts have no ids.

    No special tokens are added, but any that appear in the text are encoded as their ids.
    """
    return docs.withColumn(
        "token_ids",
        map_batches(null_to_empty(), Encoder(vocabulary), "binary", _BATCH_BYTES),
    )


def decode(df: DataFrame, vocabulary: Mapping) -> DataFrame:
    """Decode packed ``token_ids`` into a ``decoded`` column, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and
    the end-of-word suffix becomes a space.
    """
    packed_ids = F.coalesce("token_ids", F.lit(b""))
    return df.withColumn(
        "decoded", map_batches(packed_ids, Decoder(vocabulary), "string")
    )


def pack_id(token_id: int) -> bytes:
    """Serialize a token id as four little-endian bytes."""
    return token_id.to_bytes(ID_TYPE.itemsize, "little")


def token_count(packed_ids: Column) -> Column:
    """Return the number of packed token ids as a long."""
    return (F.length(packed_ids) / ID_TYPE.itemsize).cast("long")
