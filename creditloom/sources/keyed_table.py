"""Upserts on plain Parquet that read and rewrite only the affected hash buckets."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, xxhash64

from creditloom.errors import MissingInputError
from creditloom.sources import folders

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_BUCKET, _VERSION = "_bucket", "_version"

# Compact a bucket once it has more live versions than this, regardless of the size of its changes.
_MAX_VERSIONS = 100


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one current row per key.

    Rows are hash-partitioned on the first key column into ``buckets`` directories and sorted by
    key. The first upsert fixes the bucket count. Each upsert writes a new version to the affected
    buckets and commits it atomically with an empty marker file, so readers never see a partial
    upsert. A bucket is compacted into a new snapshot once its changes are larger than its last
    snapshot, which bounds write amplification. Files are never overwritten or deleted.

    For each key, the current row is the one with the highest ``precedence`` values, with ties
    broken by the latest upsert.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    precedence: Sequence[str] = ()
    buckets: int | None = None

    def exists(self) -> bool:
        return bool(self._commits())

    def latest_batch(self) -> str:
        return list(self._commits().values())[-1]

    def upsert(self, df: DataFrame, batch_id: str) -> bool:
        """Upsert ``df`` and return True, or return False if ``batch_id`` was already committed.

        Keys in ``df`` must be unique. If ``buckets`` is unset, a new table uses the session's
        shuffle partition count.
        """
        commits = self._commits()
        if batch_id in commits.values():
            return False
        version = self._commit(df, _CHANGES if commits else _SNAPSHOT, batch_id)
        live_paths = self._live(range(_bucket_count(version))) if commits else []
        if to_compact := [
            paths
            for paths in live_paths
            if paths[-1].endswith(version) and self._is_due(paths)
        ]:
            self._commit(self._current(to_compact), _SNAPSHOT, batch_id)
        return True

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by the leading key columns in ``among``."""
        if not (commits := self._commits()):
            raise MissingInputError(f"nothing has been written to {self.path}")
        num_buckets = _bucket_count(min(commits))
        if among is None:
            return self._current(self._live(range(num_buckets)))
        bucket_key = col(self.key[0]).cast(self._empty().schema[self.key[0]].dataType)
        bucket_ids = collect_set(_hash_bucket(bucket_key, num_buckets))
        bucket_ids, min_key, max_key = among.agg(
            bucket_ids, F.min(bucket_key), F.max(bucket_key)
        ).first()
        candidates = self._scan(
            path for paths in self._live(bucket_ids) for path in paths
        )
        candidates = candidates.where(
            bucket_key.between(min_key, max_key) | bucket_key.isNull()
        )
        return self._winners(_filter_by_keys(candidates, among, "left_semi"))

    def superseded(self) -> list[str]:
        """List directories no new reader needs, which may be deleted while no job is writing."""
        bucket_ids = range(_bucket_count(min(self._commits())))
        live_paths = {path for paths in self._live(bucket_ids) for path in paths}
        return [
            p
            for bucket_id in bucket_ids
            for p in self._stored(bucket_id).values()
            if p not in live_paths
        ]

    def _commit(self, df: DataFrame, commit_type: str, batch_id: str) -> str:
        commits = self._commits()
        configured_buckets = self.buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = _bucket_count(min(commits)) if commits else configured_buckets
        version = f"{len(commits):010d}-{commit_type}-{num_buckets}-{uuid.uuid4().hex}"
        if not commits:
            df.limit(0).write.parquet(f"{self.path}/schema/{version}")
        partition_columns = {
            _BUCKET: _hash_bucket(col(self.key[0]), num_buckets),
            _VERSION: lit(version),
        }
        bucketed_df = df.withColumns(partition_columns).hint("rebalance", _BUCKET)
        writer = bucketed_df.sortWithinPartitions(
            *partition_columns, *self.key
        ).write.partitionBy(*partition_columns)
        writer.mode("append").parquet(f"{self.path}/data")
        folders.touch(
            self.spark, f"{self.path}/_commits/{version}={quote(batch_id, safe='')}"
        )
        return version

    def _commits(self) -> dict[str, str]:
        """Map each committed version to its batch ID, oldest first."""
        markers = folders.list_names(self.spark, f"{self.path}/_commits")
        return dict(map(unquote, marker.split("=")) for marker in markers)

    def _stored(self, bucket_id: int) -> dict[str, str]:
        bucket_dir = f"{self.path}/data/{_BUCKET}={bucket_id}"
        names = folders.list_names(self.spark, bucket_dir)
        return {
            name.removeprefix(f"{_VERSION}="): f"{bucket_dir}/{name}" for name in names
        }

    def _live(self, bucket_ids: Iterable[int]) -> list[list[str]]:
        """Return the paths of the latest snapshot and subsequent changes per non-empty bucket."""
        commits, live_paths = self._commits(), []
        for path_by_version in map(self._stored, bucket_ids):
            if versions := [
                version for version in path_by_version if version in commits
            ]:
                base_version = max(
                    (v for v in versions if _SNAPSHOT in v), default=versions[0]
                )
                live_paths.append(
                    [
                        path_by_version[version]
                        for version in versions
                        if version >= base_version
                    ]
                )
        return live_paths

    def _is_due(self, version_paths: Sequence[str]) -> bool:
        snapshot_size, *change_sizes = (
            folders.size(self.spark, path) for path in version_paths
        )
        return sum(change_sizes) > snapshot_size or len(version_paths) > _MAX_VERSIONS

    def _empty(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/schema/{min(self._commits())}")

    def _scan(self, version_paths: Iterable[str]) -> DataFrame:
        empty_df = self._empty().withColumn(_VERSION, lit(""))
        if not (version_paths := list(version_paths)):
            return empty_df
        reader = self.spark.read.schema(empty_df.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*version_paths).drop(_BUCKET)

    def _current(self, live_paths: Sequence[Sequence[str]]) -> DataFrame:
        """Merge snapshots with their changes, deduplicating only the keys that changed."""
        snapshots = self._scan(paths[0] for paths in live_paths)
        if all(len(paths) == 1 for paths in live_paths):
            return snapshots.drop(_VERSION)
        candidates = self._scan(path for paths in live_paths for path in paths[1:])
        changed_keys = candidates.select(*self.key)
        if self.precedence:
            candidates = candidates.unionByName(
                _filter_by_keys(snapshots, changed_keys, "left_semi")
            )
        unchanged_df = _filter_by_keys(snapshots, changed_keys, "left_anti").drop(
            _VERSION
        )
        return unchanged_df.unionByName(self._winners(candidates))

    def _winners(self, candidates: DataFrame) -> DataFrame:
        # Each key has at most one row per version, so window partitions stay small.
        sort_order = [desc(column) for column in (*self.precedence, _VERSION)]
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(*sort_order)
        )
        return (
            candidates.withColumn("_place", row_number)
            .where("_place = 1")
            .drop("_place", _VERSION)
        )


def _bucket_count(version: str) -> int:
    return int(version.split("-")[2])


def _hash_bucket(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on all columns of ``keys_df``."""
    aliased_keys = keys_df.toDF(*[f"_other_{column}" for column in keys_df.columns])
    return df.join(
        aliased_keys,
        [col(c).eqNullSafe(col(f"_other_{c}")) for c in keys_df.columns],
        how,
    )
