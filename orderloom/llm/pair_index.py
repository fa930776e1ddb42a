"""Vectorised byte-pair merges over a batch of words, using an inverted index from pairs to positions."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

_NONE = -1


class MergeTable:
    """A vocabulary's merges as (left, right, merged) token id rows, ordered by rank."""

    def __init__(self, merges: np.ndarray):
        self.left, self.right, self.merged = merges.reshape(-1, 3).T.astype(np.int32)
        self._pairs = pd.Index(_pair_keys(self.left, self.right))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it is not in the table."""
        return self._pairs.get_indexer(_pair_keys(left, right))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged tokens and new offsets of the non-empty words delimited by ``offsets`` in ``symbols``."""
    index = _PairPositionIndex(symbols, offsets, table)
    while index.active_ranks:
        index.merge_lowest_rank()
    token_positions = np.flatnonzero(index.symbols != _NONE)
    return index.symbols[token_positions], np.searchsorted(token_positions, offsets)


class _PairPositionIndex:
    """Stores words as linked lists of symbols and indexes pair start positions by merge rank.

    An entry becomes stale when an adjacent merge changes its pair, and is skipped when its rank is processed.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, table: MergeTable):
        self.symbols = symbols.astype(np.int32)
        self.active_ranks = []
        self._table = table
        self._positions: dict[int, list[np.ndarray]] = {}
        self._rank_at = np.full(len(symbols), _NONE, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets[:-1]] = self._after[offsets[1:] - 1] = _NONE
        self._file(positions[self._after != _NONE])

    def merge_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active_ranks)
        starts = np.concatenate(self._positions.pop(rank))
        starts = starts[self._rank_at[starts] == rank]
        if not len(starts):
            return
        if self._table.left[rank] == self._table.right[rank]:
            starts = self._without_overlaps(np.sort(starts))
        right_positions = self._after[starts]
        following = self._after[right_positions]
        has_next = following != _NONE
        self.symbols[starts], self.symbols[right_positions] = (
            self._table.merged[rank],
            _NONE,
        )
        self._after[starts], self._before[following[has_next]] = (
            following,
            starts[has_next],
        )
        preceding = self._before[starts]
        preceding = preceding[(preceding != _NONE) & (self._rank_at[preceding] != rank)]
        self._rank_at[starts] = self._rank_at[right_positions] = _NONE
        self._file(np.concatenate([preceding, starts[has_next]]))

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the leftmost."""
        indices = np.arange(len(starts))
        is_run_start = np.append(True, self._after[starts[:-1]] != starts[1:])
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _file(self, starts: np.ndarray) -> None:
        """Index the pairs starting at these positions by merge rank."""
        self._rank_at[starts] = ranks = self._table.ranks(
            self.symbols[starts], self.symbols[self._after[starts]]
        )
        entries = np.sort(_pair_keys(ranks, starts)[ranks != _NONE])
        if not len(entries):
            return
        ranks = entries >> 32
        starts = entries.astype(np.int32)
        bounds = [
            0,
            *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(),
            len(ranks),
        ]
        for rank, first, end in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self._positions:
                heapq.heappush(self.active_ranks, rank)
            self._positions.setdefault(rank, []).append(starts[first:end])
