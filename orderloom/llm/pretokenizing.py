"""Split texts into pre-tokens, the units within which byte-pair merges are applied."""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from orderloom.llm.batches import unflatten_bytes, flatten_bytes

# Default split pattern for byte-level tokenizers, unless the tokenizer file overrides it.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
# Limit memory use: words and their pre-tokens take 20x their raw size as Python objects.
_WORDS_PER_BATCH = 8192
_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def token_bytes(token: str) -> bytes:
    """Decode a vocabulary entry to raw bytes."""
    return bytes(map(CHAR_TO_BYTE.__getitem__, token))


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading whitespace, and each text's word offset followed by the total count.

    Splits only where whitespace follows non-whitespace, a boundary that no pre-token spans.
    """
    data, offsets = flatten_bytes(texts)
    splits = np.flatnonzero((data[1:] <= 0x20) & (data[:-1] > 0x20)) + 1
    suffixes = data[splits - 2].astype(np.uint16) << 8 | data[splits - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        splits[_ASCII_SPACE[data[splits]] & ~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]
    ] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


class PreTokenizer:
    """Applies the special tokens, normaliser and split pattern of a tokenizer file.

    Latin-script words are split directly, since they behave the same in all Unicode versions. Other words
    fall back to the ``tokenizers`` library, whose own Unicode tables define the result.
    """

    def __init__(self, spec: Mapping):
        self._pattern, self._lower_case = _parse_tokenizer_spec(spec)
        self._specials = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, self._specials)) or '(?!)'})"
        )
        steps = {step: spec[step] for step in ("normalizer", "pre_tokenizer")}
        self._library = Tokenizer.from_str(
            json.dumps({**steps, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )

    def pieces(self, words: pa.Array) -> pa.Array:
        """Return the normalised pre-tokens of each word. Each special token is a separate pre-token."""
        words, starts = words.cast(pa.large_string()), range(
            0, len(words) + 1, _WORDS_PER_BATCH
        )
        return pa.concat_arrays(
            [self._pieces(words[start : start + _WORDS_PER_BATCH]) for start in starts]
        )

    def _pieces(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(words, r"[^\t-\r\x20-\x{24F}]")
        for special_token in self._specials:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(words, special_token)
            )
        raw_words = words.to_numpy(zero_copy_only=False)
        pretokens = list(
            map(
                self._pattern.findall,
                map(str.lower, raw_words) if self._lower_case else raw_words,
            )
        )
        for index in pc.indices_nonzero(needs_fallback).to_pylist():
            pretokens[index] = self._pieces_by_library(raw_words[index])
        return pa.array(pretokens, pa.list_(pa.large_string()))

    def _pieces_by_library(self, word: str) -> list[str]:
        pretokens = []
        normalizer = self._library.normalizer
        splitter = self._library.pre_tokenizer
        for index, part in enumerate(self._special.split(word)):
            if index % 2:
                pretokens.append(part)
            else:
                normalized = (
                    part if normalizer is None else normalizer.normalize_str(part)
                )
                pretokens += [
                    token_bytes(pretoken).decode()
                    for pretoken, _ in splitter.pre_tokenize_str(normalized)
                ]
        return pretokens


def _parse_tokenizer_spec(spec: Mapping) -> tuple[regex.Pattern, bool]:
    """Return the split pattern and lowercase flag. Only specs that process words independently are supported."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    if not any(token[option] for token in spec["added_tokens"] for option in options):
        match spec["normalizer"], spec["pre_tokenizer"]:
            case None, {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }:
                return regex.compile(_BYTE_LEVEL_PATTERN), False
            case (
                {
                    "normalizers": [
                        {"type": "NFC"},
                        {"pattern": {"Regex": r"\s+"}},
                        {"type": "Lowercase"},
                    ]
                },
                {
                    "pretokenizers": [
                        {"behavior": "Removed", "invert": True} as split,
                        {"use_regex": False},
                    ]
                },
            ):
                return regex.compile(split["pattern"]["Regex"]), True
    raise ValueError(
        "only byte-level BPE, plain or lower-cased with word ends, is supported"
    )
