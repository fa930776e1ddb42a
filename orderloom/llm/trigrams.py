"""Trigram index for prefiltering regular expression searches (Cox, 2012).

A trigram is three UTF-8 bytes, with ASCII letters lowercased. Queries may produce false positives
but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser as regex_syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.batches import flatten_bytes

# Stop expanding a pattern segment into exact strings when the set would exceed this size.
_MAX_EXACT_STRINGS = 16


class TrigramQuery(NamedTuple):
    """A boolean AND or OR query over trigrams and subqueries."""

    needs_all: bool
    parts: frozenset[bytes | TrigramQuery]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query and its subqueries."""
        return set().union(
            *(
                {part} if isinstance(part, bytes) else part.trigrams()
                for part in self.parts
            )
        )


FULL_SCAN = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Build a query satisfied by every text matching an ``re.ASCII`` pattern, or ``FULL_SCAN`` if no trigram is required."""
    return _to_query(
        _analyse_sequence(regex_syntax.parse(pattern.pattern, pattern.flags))
    )


def _to_query(known: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(queries)
    return FULL_SCAN if FULL_SCAN in parts else TrigramQuery(False, parts)


def _analyse_sequence(nodes: Iterable[tuple]) -> set[bytes] | TrigramQuery:
    """Return the exact strings a sequence can match if there are few, otherwise an AND query over its segments."""
    segments, exact_set = [], {b""}
    for opcode, argument in nodes:
        node_result = _analyse_node(opcode.name, argument)
        if isinstance(node_result, TrigramQuery):
            segments, exact_set = [*segments, exact_set, node_result], {b""}
        elif len(exact_set) * len(node_result) > _MAX_EXACT_STRINGS:
            segments, exact_set = [*segments, exact_set], node_result
        else:
            exact_set = {
                prefix + suffix for prefix in exact_set for suffix in node_result
            }
    return (
        TrigramQuery(
            True, frozenset(map(_to_query, [*segments, exact_set])) - {FULL_SCAN}
        )
        if segments
        else exact_set
    )


def _analyse_node(opcode: str, argument: object) -> set[bytes] | TrigramQuery:
    match opcode, argument:
        case "LITERAL", code_point:
            return {chr(code_point).encode(errors="surrogatepass").lower()}
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
        case "IN", members if all(member.name == "LITERAL" for member, _ in members):
            return _analyse_node("BRANCH", (None, [[member] for member in members]))
        case "BRANCH", (_, branches):
            alternatives = [_analyse_sequence(branch) for branch in branches]
            all_exact = not any(
                isinstance(alternative, TrigramQuery) for alternative in alternatives
            )
            return (
                set().union(*alternatives)
                if all_exact
                else _any_of(map(_to_query, alternatives))
            )
        case "SUBPATTERN", (_, added_flags, _, body) if not added_flags & re.UNICODE:
            return _analyse_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            body,
        ):
            body_result = _analyse_sequence(body)
            if (min_repeats, max_repeats) == (0, 1) and not isinstance(
                body_result, TrigramQuery
            ):
                return body_result | {b""}
            return _to_query(body_result) if min_repeats else FULL_SCAN
    return FULL_SCAN


class TrigramIndex:
    """Inverted index over one batch of texts, mapping each given trigram to a sorted posting list of row indices."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        codes = (
            data[:-2].astype(np.int32) << 16
            | data[1:-1].astype(np.int32) << 8
            | data[2:]
        )
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in trigrams]] = True
        positions = np.flatnonzero(is_indexed[codes])
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        within_text = positions + 3 <= offsets[row_indices + 1]
        entries = np.unique(
            (codes[positions].astype(np.int64) << 32 | row_indices)[within_text]
        )
        self._size = len(texts)
        self._codes = entries >> 32
        self._owners = entries & 0xFFFFFFFF

    def candidates(self, query: bytes | TrigramQuery) -> np.ndarray:
        """Return the row indices of texts that satisfy ``query``, which must use only indexed trigrams."""
        if isinstance(query, bytes):
            code = int.from_bytes(query)
            return self._owners[slice(*np.searchsorted(self._codes, [code, code + 1]))]
        if query == FULL_SCAN:
            return np.arange(self._size)
        postings = sorted(map(self.candidates, query.parts), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, postings)
