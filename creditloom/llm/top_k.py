"""Exact top-k inner-product search using three-phase uniform threshold (TPUT; Cao and Wang, 2004).

The dimensions are split into ``m`` slices. For a query, each slice gives a list of partial scores,
and a candidate's total score is their sum. The query-candidate cross product is processed in tiles
of bounded size.

1. Each tile computes total scores for the top entries of its lists. The k-th best across all tiles
   is the cutoff, a lower bound on the true k-th score.
2. The cutoff is sent to every tile. A candidate that meets it must have a partial score of at least
   ``cutoff / m`` in some list, so only those entries are collected. A missing entry is below that
   uniform threshold, which gives an upper bound on each candidate's score.
3. The missing entries are computed exactly for candidates whose upper bound meets the cutoff.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from creditloom.llm.kernels.arrays import to_padded_matrix, concat_ranges
from creditloom.llm.vectors import count_and_width, prepare_vectors
from creditloom.runtime import checkpoint

TILE_QUERIES = 4096
TILE_CANDIDATES = 8192

_MAX_TASKS = 100_000
_QUERY_BATCH_SIZE = 64
_LOOKUP_CELLS = 1 << 20
_ABSENT = np.iinfo(np.int64).min


def quantize_embeddings(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id, embedding`` with each component x quantized to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    keep the greatest vector.
    """
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    vectors = prepare_vectors(embeddings).where(col("embedding").isNotNull())
    return vectors.select("vec_id", quantized.alias("embedding"))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, slices: int = 2
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` matches, or all if fewer.

    Both inputs hold ``vec_id`` and an integer ``embedding``, as :func:`quantize_embeddings` returns
    them, and invalid or duplicate rows are handled the same way. A query never matches its own id,
    ties go to the smaller id, and shorter vectors are zero-padded. Partial scores saturate at
    ``2**62 / slices``.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and the number of slices must be positive")
    queries, candidates = (
        checkpoint(prepare_vectors(df).where(col("embedding").isNotNull()))
        for df in (queries, candidates)
    )
    (n_queries, query_width), (n_candidates, width) = map(
        count_and_width, (queries, candidates)
    )
    search = _TileSearch(k, slices, max(width, query_width))
    block_counts = {
        "query_block": max(1, math.ceil(n_queries / TILE_QUERIES)),
        "candidate_block": max(1, math.ceil(n_candidates / TILE_CANDIDATES)),
    }

    def group_by_tile(
        vectors: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        block = pmod(xxhash64("vec_id"), lit(block_counts[block_col])).cast("int")
        other_blocks = explode(sequence(lit(0), lit(block_counts[other_block_col] - 1)))
        replicated = vectors.select(
            "*", block.alias(block_col), other_blocks.alias(other_block_col)
        )
        n_partitions = min(math.prod(block_counts.values()), _MAX_TASKS)
        return replicated.repartition(n_partitions, *block_counts).groupBy(
            *block_counts
        )

    def find_top_k(query_df: DataFrame, phase: Callable) -> DataFrame:
        def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            return search.visit(phase, left, right)

        candidate_tiles = group_by_tile(candidates, "candidate_block", "query_block")
        tiles = group_by_tile(query_df, "query_block", "candidate_block").cogroup(
            candidate_tiles
        )
        scored = tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )
        window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = scored.withColumn("rank", row_number().over(window)).where(
            col("rank") <= k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    kth_matches = find_top_k(queries, search.heads).where(col("rank") == k)
    cutoffs = kth_matches.select(
        col("query_id").alias("vec_id"), col("score").alias("cutoff")
    )
    return find_top_k(
        queries.join(checkpoint(cutoffs), "vec_id", "left"), search.sufficient
    )


@dataclass(frozen=True)
class _TileSearch:
    """Per-tile search. Each phase returns query indices, candidate indices and their scores."""

    k: int
    slices: int
    width: int

    def visit(
        self, phase: Callable, queries: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        """Run a phase over batches of queries, keeping at most k results per query."""
        candidate_ids = candidates["vec_id"].to_numpy()
        candidate_slices = self._sliced(candidates)
        results = [np.empty((3, 0), np.int64)]
        for start in range(
            0, len(queries) if len(candidate_ids) else 0, _QUERY_BATCH_SIZE
        ):
            query_batch = queries.slice(start, _QUERY_BATCH_SIZE)
            query_ids = query_batch["vec_id"].to_numpy()
            score_lists = _ScoreLists(
                self._sliced(query_batch),
                candidate_slices,
                query_ids[:, None] == candidate_ids,
            )
            rows, columns, scores = phase(score_lists, query_batch)
            order = np.lexsort((candidate_ids[columns], -scores, rows))
            order = order[concat_ranges(0, np.bincount(rows)) < self.k]
            results.append(
                np.stack(
                    [
                        query_ids[rows[order]],
                        candidate_ids[columns[order]],
                        scores[order],
                    ]
                )
            )
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    def _sliced(self, vectors: pa.Table) -> list[np.ndarray]:
        matrix = to_padded_matrix(
            vectors["embedding"].combine_chunks(), self.width, np.int64
        )
        # float64 is fast, and exact for scores below 2**53. Otherwise use exact Python integers.
        fits_float64 = (
            np.abs(matrix.astype(np.float64)).max(initial=0) ** 2 * self.width < 2**53
        )
        return np.array_split(
            matrix.astype(np.float64 if fits_float64 else object), self.slices, axis=1
        )

    def heads(self, score_lists: "_ScoreLists", _: pa.Table) -> tuple[np.ndarray, ...]:
        """Run phase 1: compute total scores for the top k entries of each list."""
        selected = np.zeros(score_lists.excluded.shape, bool)
        depth = min(self.k, selected.shape[1])
        for part in range(self.slices):
            top_indices = np.argpartition(score_lists.entries(part), -depth, axis=1)[
                :, -depth:
            ]
            np.put_along_axis(selected, top_indices, True, axis=1)
        rows, columns = np.nonzero(selected & ~score_lists.excluded)
        return (
            rows,
            columns,
            sum(
                score_lists.look_up(part, rows, columns) for part in range(self.slices)
            ),
        )

    def sufficient(
        self, score_lists: "_ScoreLists", query_batch: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Run phases 2 and 3. A query with fewer than k candidates has no cutoff and keeps all."""
        cutoff = query_batch["cutoff"].fill_null(-(1 << 62)).to_numpy()
        threshold = -(-cutoff // self.slices)
        collected = []
        for part in range(self.slices):
            entries = score_lists.entries(part)
            flat_indices = np.flatnonzero(entries >= threshold[:, None])
            collected.append((flat_indices, entries.ravel()[flat_indices]))

        pair_indices = np.unique(
            np.concatenate([flat_indices for flat_indices, _ in collected])
        )
        rows, columns = np.divmod(pair_indices, score_lists.excluded.shape[1])
        partials = np.tile(threshold[rows] - 1, (self.slices, 1))
        for part, (flat_indices, entries) in enumerate(collected):
            partials[part, pair_indices.searchsorted(flat_indices)] = entries
        for part in range(self.slices):
            missing = (partials[part] < threshold[rows]) & (
                partials.sum(axis=0) >= cutoff[rows]
            )
            partials[part, missing] = score_lists.look_up(
                part, rows[missing], columns[missing]
            )
        scores = partials.sum(axis=0)
        meets_cutoff = scores >= cutoff[rows]
        return rows[meets_cutoff], columns[meets_cutoff], scores[meets_cutoff]


@dataclass(frozen=True)
class _ScoreLists:
    """Per-slice partial scores for a batch of queries (rows) and a tile's candidates (columns)."""

    queries: list[np.ndarray]
    candidates: list[np.ndarray]
    excluded: np.ndarray

    def entries(self, part: int) -> np.ndarray:
        left, right = self._alike(self.queries[part], self.candidates[part])
        scores = self._integers(left @ right.T)
        scores[self.excluded] = _ABSENT
        return scores

    def look_up(self, part: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        queries, candidates = self._alike(self.queries[part], self.candidates[part])
        n_batches = 1 + len(rows) * queries.shape[1] // _LOOKUP_CELLS
        pairs = zip(np.array_split(rows, n_batches), np.array_split(columns, n_batches))
        products = [
            (queries[row] * candidates[column]).sum(axis=1) for row, column in pairs
        ]
        return self._integers(np.concatenate(products))

    @staticmethod
    def _alike(*matrices: np.ndarray) -> list[np.ndarray]:
        if len({matrix.dtype for matrix in matrices}) == 1:
            return list(matrices)
        return [matrix.astype(np.int64).astype(object) for matrix in matrices]

    def _integers(self, scores: np.ndarray) -> np.ndarray:
        limit = (1 << 62) // len(self.queries)
        return (
            scores.clip(-limit, limit) if scores.dtype == object else scores
        ).astype(np.int64)
