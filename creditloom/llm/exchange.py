"""Shuffle large numbers of tiny records, such as one per word, as compressed columnar blocks.

Each task serializes all its records for a bucket into a single row. Spark groups these by bucket,
so it shuffles thousands of times fewer rows, and far fewer bytes, than with one row per record.

Buckets have a fixed size, so their number grows with the data. Above ``MAX_FAN_OUT`` buckets,
records are routed through multiple shuffle hops to keep the blocks large.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from creditloom.llm.kernels.arrays import group_rows_by_key
from creditloom.llm.kernels.hashing import mix64

BLOCK_SCHEMA = "bucket int, block binary"
MAX_FAN_OUT = 512
MAX_TASKS = 100_000

Reducer = Callable[[int, Iterator[list[np.ndarray]]], pa.RecordBatch]


def serialize_block(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize flat columns, splitting each into byte planes so small values compress well."""
    compress = zstandard.ZstdCompressor(level=3).compress
    compressed_columns = []
    for column in map(np.ascontiguousarray, columns):
        planes = column.view(np.uint8).reshape(-1, column.itemsize).T
        compressed_columns.append(
            (column.dtype.str, [compress(plane.tobytes()) for plane in planes])
        )
    return pickle.dumps(compressed_columns)


def deserialize_block(block: bytes) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    columns = []
    for dtype, compressed_planes in pickle.loads(block):
        planes = [
            np.frombuffer(decompressor.decompress(plane), np.uint8)
            for plane in compressed_planes
        ]
        columns.append(np.stack(planes, axis=1).reshape(-1).view(dtype))
    return columns


def concat_parts(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the corresponding columns of all parts."""
    return [np.concatenate(column) for column in zip(*parts)]


def coalesce_parts(
    parts: Iterable[Sequence[np.ndarray]], min_records: int
) -> Iterator[list[np.ndarray]]:
    """Merge consecutive parts into batches of at least ``min_records``; the last may be smaller."""
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += len(part[0])
        if count >= min_records:
            columns = concat_parts(buffer)
            buffer = []
            count = 0
            yield columns
    if count:
        yield concat_parts(buffer)


def hash_to_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(buckets)).view(np.int64)


def blocks_to_batch(blocks: Mapping[int, bytes]) -> pa.RecordBatch:
    columns = [
        pa.array(blocks.keys(), pa.int32()),
        pa.array(blocks.values(), pa.binary()),
    ]
    return pa.record_batch(columns, names=["bucket", "block"])


def partition_by_bucket(
    buckets: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Partition records into one serialized block per target bucket."""
    by_bucket = group_rows_by_key(buckets).items()
    return blocks_to_batch(
        {
            bucket: serialize_block([column[rows] for column in columns])
            for bucket, rows in by_bucket
        }
    )


@dataclass(frozen=True)
class Routing:
    """Multi-hop shuffle routing: hop i sets digit i, in base ``fan_out``, of a key's bucket id."""

    hops: int
    fan_out: int

    @classmethod
    def with_buckets(cls, min_buckets: int) -> "Routing":
        hops = max(1, math.ceil(math.log(min_buckets, MAX_FAN_OUT)))
        return cls(hops, math.ceil(min_buckets ** (1 / hops)))

    @classmethod
    def for_texts(cls, texts: DataFrame, bucket_bytes: int) -> "Routing":
        """Plan one bucket per ``bucket_bytes`` of text, or more if cores would otherwise be idle."""
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        return cls.with_buckets(
            max(math.ceil(total_bytes / bucket_bytes), min(parallelism, MAX_FAN_OUT))
        )

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops

    def origin(self, keys: np.ndarray) -> int:
        """Pick a source bucket for unbucketed records, hashing their keys to balance tasks."""
        return hash_to_bucket(mix64(keys).sum(keepdims=True), self.buckets).item()

    def targets(self, hop: int, bucket: int, keys: np.ndarray) -> np.ndarray:
        """Return the target bucket at ``hop`` for each key currently in ``bucket``."""
        stride = self.fan_out**hop
        digits = hash_to_bucket(keys, self.buckets) // stride % self.fan_out
        return bucket + (digits - bucket // stride % self.fan_out) * stride

    def each_bucket(
        self, blocks: DataFrame, reducer: Reducer, schema: str = BLOCK_SCHEMA
    ) -> DataFrame:
        """Apply ``reducer`` to each bucket's deserialized blocks, balancing buckets across tasks."""

        def reduce_bucket(table: pa.Table) -> pa.Table:
            parts = (deserialize_block(block.as_py()) for block in table["block"])
            return pa.Table.from_batches([reducer(table["bucket"][0].as_py(), parts)])

        partitioned_df = blocks.repartitionById(min(self.buckets, MAX_TASKS), "bucket")
        return partitioned_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)

    def deliver(
        self,
        blocks: DataFrame,
        key_func: Callable[[list[np.ndarray]], np.ndarray],
        reducer: Reducer,
        schema: str = BLOCK_SCHEMA,
    ) -> DataFrame:
        """Shuffle blocks already partitioned for hop 0 to their final buckets and reduce them."""

        def repartition_bucket(
            hop: int, bucket: int, parts: Iterator[list[np.ndarray]]
        ) -> pa.RecordBatch:
            columns = concat_parts(parts)
            return partition_by_bucket(
                self.targets(hop, bucket, key_func(columns)), columns
            )

        for hop in range(1, self.hops):
            blocks = self.each_bucket(blocks, partial(repartition_bucket, hop))
        return self.each_bucket(blocks, reducer, schema)
