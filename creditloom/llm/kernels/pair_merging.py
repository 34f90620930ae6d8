"""Vectorized byte-pair encoding (BPE) merges over padded matrices of pieces bucketed by length."""

import heapq
from collections.abc import Mapping

import numpy as np

from creditloom.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    group_rows_by_key,
)
from creditloom.llm.kernels.hashing import GOLDEN_GAMMA

# Merging a matrix row is quadratic in its length, so the rare longer pieces use a heap instead.
MAX_ROW_BYTES = 2048

_PAD = -1
_NO_MERGE = np.iinfo(np.int32).max


class PairTable:
    """An open-addressing hash table mapping pairs of adjacent token ids to the merged token id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            free = np.flatnonzero(self._ranks[slots] == _NO_MERGE)
            inserted = free[np.unique(slots[free], return_index=True)[1]]
            self._keys[slots[inserted]], self._ranks[slots[inserted]] = (
                keys[inserted],
                merged[inserted],
            )
            keys, merged, slots = (
                np.delete(column, inserted) for column in (keys, merged, slots)
            )
            slots = (slots + 1) % len(self._keys)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = ((left.astype(np.int64) << 32) | right).ravel()
        return keys, ((keys.view(np.uint64) * GOLDEN_GAMMA) >> (64 - self._bits)).view(
            np.int64
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair. Unknown pairs and pairs with padding get ``_NO_MERGE``."""
        keys, slots = self._locate(left, right)
        ranks = self._ranks[slots]
        probing = np.flatnonzero((ranks != _NO_MERGE) & (self._keys[slots] != keys))
        while len(probing):
            slots[probing] = next_slots = (slots[probing] + 1) % len(self._keys)
            ranks[probing] = slot_ranks = self._ranks[next_slots]
            probing = probing[
                (slot_ranks != _NO_MERGE) & (self._keys[next_slots] != keys[probing])
            ]
        return ranks.reshape(left.shape)

    def as_dict(self) -> dict[int, int]:
        occupied = self._ranks != _NO_MERGE
        return dict(zip(self._keys[occupied].tolist(), self._ranks[occupied].tolist()))


def merge_pieces(
    ids: np.ndarray, lengths: np.ndarray, pair_table: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to each piece of single-byte ``ids`` and return the new ids and lengths."""
    ids = ids.copy()
    offsets = lengths_to_offsets(lengths)
    short_pieces = np.flatnonzero((lengths > 1) & (lengths <= MAX_ROW_BYTES))
    # Two length buckets per power of two keep padding under a third of each matrix.
    for rows in group_rows_by_key(
        np.ceil(2 * np.log2(lengths[short_pieces])).astype(int)
    ).values():
        pieces = short_pieces[rows]
        token_idx = concat_ranges(offsets[pieces], lengths[pieces])
        columns = np.arange(lengths[pieces].max() + 2)
        token_mask = (columns > 0) & (columns <= lengths[pieces, None])
        matrix = np.full(token_mask.shape, _PAD, np.int32)
        matrix[token_mask] = ids[token_idx]
        ids[token_idx] = _merge_rows(matrix, pair_table)[token_mask]

    long_pieces = np.flatnonzero(lengths > MAX_ROW_BYTES)
    ranks = pair_table.as_dict() if len(long_pieces) else {}
    for start, end in zip(offsets[long_pieces], offsets[long_pieces + 1]):
        ids[start:end] = _merge_long_piece(ids[start:end].tolist(), ranks)

    is_token = ids != _PAD
    return ids[is_token], np.diff(lengths_to_offsets(is_token)[offsets])


def _merge_rows(ids: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Repeatedly merge each row's leftmost lowest-rank pair and shift the remaining tokens left.

    Rows must begin and end with padding. Finished rows are removed from the working matrix.
    """
    merged = np.full_like(ids, _PAD)
    source_rows = np.arange(len(ids))
    ranks = pair_table.rank(ids[:, :-1], ids[:, 1:])
    while len(ids):
        merge_pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(ids)), merge_pos]
        done = min_rank == _NO_MERGE
        if done.any():
            merged[source_rows[done], : ids.shape[1]] = ids[done]
            ids, ranks, source_rows, merge_pos, min_rank = (
                column.compress(~done, axis=0)
                for column in (ids, ranks, source_rows, merge_pos, min_rank)
            )
        rows = np.arange(len(ids))
        shift_mask = np.arange(ids.shape[1] - 1) > merge_pos[:, None]
        ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        ids[rows, merge_pos] = min_rank
        ranks[rows, merge_pos - 1] = pair_table.rank(ids[rows, merge_pos - 1], min_rank)
        ranks[rows, merge_pos] = pair_table.rank(min_rank, ids[rows, merge_pos + 1])
    return merged


def _merge_long_piece(ids: list[int], ranks: Mapping[int, int]) -> list[int]:
    """Merge with a heap in the same order as :func:`_merge_rows`. Removed tokens become padding."""
    size = len(ids)
    ids = [*ids, _PAD]
    prev_pos = list(range(-1, size))
    next_pos = [*range(1, size + 1), size]

    def get_rank(pos: int) -> int | None:
        return ranks.get(ids[pos] << 32 | ids[next_pos[pos]])

    heap = sorted(
        (rank, pos) for pos in range(size) if (rank := get_rank(pos)) is not None
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_rank(pos) != rank:
            continue
        ids[pos], ids[next_pos[pos]] = rank, _PAD
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for neighbour in (prev_pos[pos], pos):
            if (rank := get_rank(neighbour)) is not None:
                heapq.heappush(heap, (rank, neighbour))
    return ids[:size]
