"""Exact k-NN search over sparse vectors using a block-max inverted index (Ding and Suel, 2011).

Indexed vectors occupy numbered slots, partitioned into blocks. For each term and block, the index
stores the postings and their maximum weight. These maxima give an upper bound on a query's score
within a block, so blocks are scanned in descending bound order and the search terminates early once
no remaining block can change the result.
"""

from typing import NamedTuple

import numpy as np

from creditloom.llm.kernels.arrays import (
    slice_by_size,
    changes,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

BLOCK_SLOTS = 128

# Scores are quantized to this many fractional bits. Ties are broken by the lower slot.
_SCORE_BITS = 36
_SLOT_BITS = 26
_SLOT_MASK = (1 << _SLOT_BITS) - 1
_BATCH_CELLS = 1 << 20


class SparseRows(NamedTuple):
    """Sparse rows of positive term weights, stored as flat terms and weights plus row lengths."""

    terms: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "SparseRows":
        indices = concat_ranges(
            lengths_to_offsets(self.lengths)[:-1][rows], self.lengths[rows]
        )
        return SparseRows(
            self.terms[indices], self.weights[indices], self.lengths[rows]
        )


class BlockMaxIndex:
    """Block-max inverted index of unit vectors; row i of ``vectors`` is stored in slot i."""

    def __init__(self, vectors: SparseRows, terms: int):
        self._slots = len(vectors.lengths)
        self._blocks = -(-self._slots // BLOCK_SLOTS)
        term_order = np.argsort(vectors.terms, kind="stable")
        term_ids = vectors.terms[term_order].astype(np.int64)
        block_ids, positions = np.divmod(
            lengths_to_row_indices(vectors.lengths)[term_order], BLOCK_SLOTS
        )
        self._places = positions.astype(np.int16)
        self._weights = vectors.weights[term_order]
        self._postings_per_term = np.bincount(term_ids, minlength=terms)

        # A segment holds one term's postings within one block.
        starts = np.flatnonzero(changes(term_ids, block_ids))
        self._segment_offsets = np.append(starts, len(term_ids))
        self._segment_blocks = block_ids[starts]
        self._segment_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_offsets = term_ids[starts].searchsorted(np.arange(terms + 1))

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots and cosines of up to k nearest vectors per query, nearest first."""
        k = min(k, self._slots)
        top_k = np.zeros((len(queries.lengths), k), np.int64)
        posting_offsets = lengths_to_offsets(self._postings_per_term[queries.terms])[
            lengths_to_offsets(queries.lengths)
        ]
        query_costs = np.diff(posting_offsets) // 16 + self._blocks + BLOCK_SLOTS
        for rows in slice_by_size(query_costs, _BATCH_CELLS) if k else ():
            top_k[rows] = self._search(queries.take(rows), k)
        return ~top_k & _SLOT_MASK, (top_k >> _SLOT_BITS) / 2.0**_SCORE_BITS

    def _search(self, queries: SparseRows, k: int) -> np.ndarray:
        num_queries = len(queries.lengths)
        segments_per_term = np.diff(self._term_offsets)[queries.terms]
        segments = concat_ranges(self._term_offsets[queries.terms], segments_per_term)
        weights = np.repeat(queries.weights, segments_per_term)
        cells = (
            np.repeat(lengths_to_row_indices(queries.lengths), segments_per_term)
            * self._blocks
        )
        cells += self._segment_blocks[segments]
        # Bounds and scores sum terms in the same order, so rounding cannot invalidate a bound.
        bounds = np.bincount(
            cells, weights * self._segment_maxima[segments], num_queries * self._blocks
        )
        bounds = _encode_rank_keys(
            bounds.reshape(num_queries, -1), np.arange(self._blocks) * BLOCK_SLOTS
        )
        cell_order = np.argsort(cells, kind="stable")
        segments = segments[cell_order]
        weights = weights[cell_order]
        cell_offsets = lengths_to_offsets(np.bincount(cells, minlength=bounds.size))

        top_k = np.full((num_queries, k), -1, np.int64)
        rows = np.arange(num_queries)
        for blocks in np.argsort(-bounds, axis=1).T:
            rows = rows[bounds[rows, blocks[rows]] > top_k[rows, 0]]
            if not len(rows):
                break
            cells = rows * self._blocks + blocks[rows]
            segments_per_row = cell_offsets[cells + 1] - cell_offsets[cells]
            segment_indices = concat_ranges(cell_offsets[cells], segments_per_row)
            scores = self._block_scores(
                segments[segment_indices], weights[segment_indices], segments_per_row
            )
            slots = blocks[rows, None] * BLOCK_SLOTS + np.arange(BLOCK_SLOTS)
            candidates = np.where(
                slots < self._slots, _encode_rank_keys(scores, slots), -1
            )
            top_k[rows] = np.partition(
                np.hstack([top_k[rows], candidates]), -k, axis=1
            )[:, -k:]
        return np.sort(top_k, axis=1)[:, ::-1]

    def _block_scores(
        self, segments: np.ndarray, weights: np.ndarray, segments_per_row: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for one block per query row from that row's segments."""
        sizes = self._segment_offsets[segments + 1] - self._segment_offsets[segments]
        postings = concat_ranges(self._segment_offsets[segments], sizes)
        cells = (
            np.repeat(lengths_to_row_indices(segments_per_row) * BLOCK_SLOTS, sizes)
            + self._places[postings]
        )
        products = np.repeat(weights, sizes) * self._weights[postings]
        return np.bincount(
            cells, products, len(segments_per_row) * BLOCK_SLOTS
        ).reshape(-1, BLOCK_SLOTS)


def _encode_rank_keys(scores: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Pack scores and slots into integer keys that are greater for higher scores, then lower slots."""
    # A sum of block maxima can exceed 1, but a cosine cannot, so clamp it.
    quantized = np.rint(np.minimum(scores, 1) * 2.0**_SCORE_BITS).astype(np.int64)
    return quantized << _SLOT_BITS | (~slots & _SLOT_MASK)
