"""Reduce each document's shingle set to the shingles it shares with other documents.

A shingle unique to one document adds to that set's size but not to any intersection. Computing
document frequencies once therefore leaves far fewer shingles to compare, and orders the remaining
ones from rare to common.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm import exchange
from creditloom.llm.exchange import Routing
from creditloom.llm.frames import find_frequent_keys, materialize_and_release, spread
from creditloom.llm.kernels.arrays import (
    to_list_column,
    lookup_positions,
    split_text_batches,
)
from creditloom.llm.kernels.hashing import shingle_sets

BUCKET_BYTES = 8 << 20
ENTRIES_PER_SHUFFLE_BATCH = 1_500_000

# To avoid skew, the frequencies of common shingles are estimated from a sample rather than counted
# in a shuffle. The estimates affect only the search order, never the results.
COMMON_SAMPLE = 0.01
MIN_COMMON_COUNT = 20
MAX_COMMON_SHINGLES = 1_000_000

# A token's bits from this position up store its frequency level: floor(log2(document frequency)).
LEVEL_SHIFT = 56

_UNCOUNTED, _TOKEN, _SET_SIZE = np.arange(3, dtype=np.int8)


def find_shared_shingles(
    texts: DataFrame, words: int, min_shared_fraction: Fraction
) -> DataFrame:
    """Return ``doc_id, size, tokens`` for each row of ``texts``, whose ids must be unique.

    ``size`` is the number of distinct shingles. ``tokens`` holds the ids of the shared ones, in
    ascending frequency level. It is empty if they are less than ``min_shared_fraction`` of the set.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.record_batch(
                {"key": shingle_sets(batch["text"], words)[0].view(np.int64)}
            )

    sampled = texts.sample(COMMON_SAMPLE, seed=0).mapInArrow(
        extract_shingles, "key long"
    )
    common_shingles, counts = find_frequent_keys(
        sampled, MIN_COMMON_COUNT, MAX_COMMON_SHINGLES
    )
    routing = Routing.for_texts(texts, BUCKET_BYTES)
    # Assign token ids to common shingles as if they formed one extra bucket.
    common_tokens = _tokens(counts / COMMON_SAMPLE, routing.buckets, routing.buckets)
    counter = _ShingleCounter(
        words, min_shared_fraction, routing, common_shingles, common_tokens
    )

    # Sort within partitions so that a retried task routes every entry identically.
    sorted_texts = spread(texts).sortWithinPartitions("doc_id")
    blocks = sorted_texts.mapInArrow(counter.scatter, exchange.BLOCK_SCHEMA)
    blocks = routing.deliver(blocks, _get_partition_keys, counter.count)
    schema = "doc_id long, size long, tokens array<long>"
    token_sets = routing.deliver(blocks, _get_partition_keys, counter.assemble, schema)
    return materialize_and_release(token_sets, "shingle-sets")


def _tokens(counts: np.ndarray, bucket: int, buckets: int) -> np.ndarray:
    """Return globally unique token ids for one bucket's shingles that sort by frequency level."""
    levels = np.log2(counts).astype(np.int64)
    return levels << LEVEL_SHIFT | (np.arange(len(counts)) * (buckets + 1) + bucket)


def _get_partition_keys(entries: list[np.ndarray]) -> np.ndarray:
    """Return each entry's partition key: the shingle hash if uncounted, else the document id."""
    doc_ids, values, kinds = entries
    return np.where(kinds == _UNCOUNTED, values, doc_ids)


@dataclass(frozen=True)
class _ShingleCounter:
    """The scatter, count and assemble stages, which exchange ``(doc_id, value, kind)`` entries."""

    words: int
    least_share: Fraction
    routing: Routing
    common: np.ndarray
    common_tokens: np.ndarray

    def scatter(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = map(self._entries, split_text_batches(batches))
        for doc_ids, values, kinds in exchange.coalesce_parts(
            entries, ENTRIES_PER_SHUFFLE_BATCH
        ):
            positions = lookup_positions(values, self.common)
            is_common = (positions >= 0) & (kinds == _UNCOUNTED)
            values[is_common], kinds[is_common] = (
                self.common_tokens[positions[is_common]],
                _TOKEN,
            )
            yield self._send(self.routing.origin(doc_ids), [doc_ids, values, kinds])

    def _send(self, bucket: int, entries: list[np.ndarray]) -> pa.RecordBatch:
        return exchange.partition_by_bucket(
            self.routing.targets(0, bucket, _get_partition_keys(entries)), entries
        )

    def _entries(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        shingles, sizes = shingle_sets(batch["text"], self.words)
        doc_ids = batch["doc_id"].to_numpy()
        kinds = np.repeat([_UNCOUNTED, _SET_SIZE], [len(shingles), len(doc_ids)])
        return [
            np.r_[np.repeat(doc_ids, sizes), doc_ids],
            np.r_[shingles.view(np.int64), sizes],
            kinds,
        ]

    def count(self, bucket: int, blocks: Iterator[list[np.ndarray]]) -> pa.RecordBatch:
        doc_ids, values, kinds = exchange.concat_parts(blocks)
        shingles, counts = np.unique(values[kinds == _UNCOUNTED], return_counts=True)
        positions = lookup_positions(values, shingles[counts > 1])
        is_shared = (positions >= 0) & (kinds == _UNCOUNTED)
        values[is_shared] = _tokens(counts[counts > 1], bucket, self.routing.buckets)[
            positions[is_shared]
        ]
        kinds[is_shared] = _TOKEN
        return self._send(
            bucket, [column[kinds != _UNCOUNTED] for column in (doc_ids, values, kinds)]
        )

    def assemble(self, _: int, blocks: Iterator[list[np.ndarray]]) -> pa.RecordBatch:
        doc_ids, values, kinds = exchange.concat_parts(blocks)
        unique_ids = doc_ids[kinds == _SET_SIZE]
        sizes = values[kinds == _SET_SIZE]
        doc_indices = lookup_positions(doc_ids[kinds == _TOKEN], unique_ids)
        tokens = values[kinds == _TOKEN]
        counts = np.bincount(doc_indices, minlength=len(unique_ids))
        meets_threshold = (
            counts * self.least_share.denominator >= sizes * self.least_share.numerator
        )
        doc_indices, tokens = (
            doc_indices[meets_threshold[doc_indices]],
            tokens[meets_threshold[doc_indices]],
        )
        tokens = to_list_column(
            tokens[np.lexsort((tokens, doc_indices))], counts * meets_threshold
        )
        return pa.record_batch({"doc_id": unique_ids, "size": sizes, "tokens": tokens})
