"""Partition an ordered sequence of indivisible groups into shards, minimizing the largest shard.

A cumulative sum gives each group's end offset in bytes. A binary search then finds the smallest
capacity at which greedy packing fits all groups. The offsets stay in a DataFrame: the driver
searches a bounded histogram of them and refines only the buckets where a boundary is ambiguous.
"""

from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
)

from creditloom.llm.frames import deduplicate_by_key, running_totals
from creditloom.runtime import checkpoint

# The initial histogram has at most 2**SUMMARY_BITS buckets; refining splits one into 2**ZOOM_BITS.
SUMMARY_BITS = 14
ZOOM_BITS = 10
_NEIGHBOURS = 16


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` per document; equal texts share a shard.

    A document's size is its UTF-8 length plus one separator byte. Groups are ordered by the SHA-256
    of their text, which gives a deterministic shuffle. Null text is treated as empty. Rows with a
    null id are dropped, and duplicate ids keep the greatest text.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    sized_docs = deduplicate_by_key(docs.select("doc_id", "text")).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("group"),
    )
    return assign_shards(checkpoint(sized_docs), shards).drop("group")


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows of ``doc_id``, ``group`` and a positive ``size``.

    Shards are contiguous ranges of ``group``, chosen to minimize the size of the largest shard.
    Slots are zero-based and ordered by group and id. Shards are filled in order, so trailing shards
    stay empty when there are too few groups or one group is much larger than the rest.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    positioned = running_totals(
        rows.select(
            "group", "doc_id", "size", lit(1).alias("one"), struct("*").alias("row")
        ),
        ["group", "doc_id"],
        reach="size",
        number="one",
    )
    positioned = checkpoint(positioned)
    offsets = _GroupEndOffsets(
        checkpoint(positioned.groupBy("group").agg(F.max("reach").alias("reach")))
    )
    boundaries = lit(_find_minimax_boundaries(offsets, shards)).cast("array<long>")
    positioned = positioned.withColumn(
        "shard", size(F.filter(boundaries, lambda x: x < col("reach")))
    )
    shard_starts = positioned.groupBy("shard").agg(F.min("number").alias("first"))
    row = col("row").withField("shard", col("shard"))
    row = row.withField("slot", col("number") - col("first"))
    return (
        positioned.join(broadcast(shard_starts), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ``doc_id, text, slot`` to new Parquet partitions ``path/shard=N``, sorted by slot."""
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    sharded = docs.join(
        shard_documents(docs, shards).select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


class _OffsetBucket(NamedTuple):
    """A histogram bucket of group end offsets that differ only in their lowest ``shift`` bits."""

    first: int
    last: int
    ends: int
    shift: int


class _GroupEndOffsets:
    """A driver-side histogram of group end offsets, refined on demand."""

    def __init__(self, offsets: DataFrame):
        self._ends = offsets
        self.total = offsets.agg(F.max("reach")).first()[0] or 0
        shift = max(self.total.bit_length() - SUMMARY_BITS, 0)
        self._cells = sorted(
            [_OffsetBucket(0, 0, 1, 0), *self._summarise(offsets, shift)]
        )

    @staticmethod
    def _summarise(offsets: DataFrame, shift: int) -> list[_OffsetBucket]:
        buckets = offsets.groupBy(shiftright("reach", shift))
        histogram = buckets.agg(F.min("reach"), F.max("reach"), count("*"))
        return [_OffsetBucket(*row[1:], shift) for row in histogram.collect()]

    def fill(
        self, capacity: int, shards: int, hopeful: bool
    ) -> tuple[list[int], set[int]]:
        """Return the greedy shard boundaries for a capacity and the indices of ambiguous buckets.

        With ``hopeful``, assume a group ends at every possible offset, giving upper bounds on the
        true boundaries. Otherwise use only known offsets, giving lower bounds.
        """
        boundaries = []
        ambiguous_indices = set()
        boundary = 0
        for _ in range(shards):
            limit = boundary + capacity
            index = (
                bisect_right(self._cells, limit, key=lambda bucket: bucket.first) - 1
            )
            bucket = self._cells[index]
            boundary = bucket.last if bucket.last <= limit else bucket.first
            if bucket.first < limit < bucket.last and bucket.ends > 2:
                ambiguous_indices.add(index)
                boundary = limit if hopeful else boundary
            boundaries.append(boundary)
        return boundaries, ambiguous_indices

    def zoom(self, ambiguous_indices: set[int]) -> None:
        """Split the coarsest ambiguous buckets and their neighbours.

        Neighbours are included because later boundaries tend to fall in them.
        """
        shift = max(self._cells[index].shift for index in ambiguous_indices)
        to_split = {
            bucket
            for index in ambiguous_indices
            for bucket in self._cells[
                max(index - _NEIGHBOURS, 0) : index + _NEIGHBOURS + 1
            ]
            if bucket.shift == shift and bucket.ends > 2
        }
        in_buckets = shiftright("reach", shift).isin(
            [bucket.first >> shift for bucket in to_split]
        )
        refined = self._summarise(
            self._ends.where(in_buckets), max(shift - ZOOM_BITS, 0)
        )
        self._cells = sorted(
            [*(bucket for bucket in self._cells if bucket not in to_split), *refined]
        )


def _find_minimax_boundaries(offsets: _GroupEndOffsets, shards: int) -> list[int]:
    """Return each shard's end offset under greedy packing at the minimum feasible capacity."""

    def find_greedy_boundaries(capacity: int, exact: bool) -> list[int]:
        while True:
            lower_bounds, lower_ambiguous = offsets.fill(
                capacity, shards, hopeful=False
            )
            upper_bounds, upper_ambiguous = offsets.fill(capacity, shards, hopeful=True)
            feasibility_known = (
                lower_bounds[-1] == offsets.total or upper_bounds[-1] < offsets.total
            )
            if lower_bounds == upper_bounds or (feasibility_known and not exact):
                return lower_bounds
            offsets.zoom(lower_ambiguous | upper_ambiguous)

    low = -(-offsets.total // shards)
    high = offsets.total
    while low < high:
        middle = (low + high) // 2
        if find_greedy_boundaries(middle, exact=False)[-1] == offsets.total:
            high = middle
        else:
            low = middle + 1
    return find_greedy_boundaries(low, exact=True)
