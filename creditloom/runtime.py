"""Cluster runtime utilities: scratch storage, checkpoints, bounded collects and concurrent jobs."""

import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar
from zipfile import ZipFile

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.errors import TooLargeError
from creditloom.sources import folders

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# The JVM does not JIT-compile larger methods, which Spark would otherwise generate for wide tables.
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_METHOD_BYTES = "8000"

_setup_lock = threading.Lock()
_shipped_packages = weakref.WeakKeyDictionary()
_limiting_blocks = weakref.WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="creditloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so tasks can import it without it being installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        # A package that is not a directory was submitted as an archive, so executors have it.
        if sc in _shipped_packages or not package_dir.is_dir():
            return
        temp_dir = tempfile.TemporaryDirectory(prefix="creditloom-")
        zip_path = f"{temp_dir.name}/creditloom-{uuid.uuid4().hex}.zip"
        with ZipFile(zip_path, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        sc.addPyFile(zip_path)
        _shipped_packages[sc] = temp_dir


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Spark codegen to methods small enough for the JVM to JIT-compile.

    An existing session limit is preserved. This context manager is reentrant and thread-safe.
    """
    with _setup_lock:
        manages_limit = (
            spark in _limiting_blocks
            or spark.conf.get(METHOD_LIMIT_SETTING, None) is None
        )
        if manages_limit:
            spark.conf.set(METHOD_LIMIT_SETTING, MAX_METHOD_BYTES)
            _limiting_blocks[spark] = _limiting_blocks.get(spark, 0) + 1
    try:
        yield
    finally:
        if manages_limit:
            with _setup_lock:
                _limiting_blocks[spark] -= 1
                if not _limiting_blocks[spark]:
                    del _limiting_blocks[spark]
                    spark.conf.unset(METHOD_LIMIT_SETTING)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitioning.

    The files are deleted when the application exits.
    """
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    fs, hadoop_path = _resolve_checkpoint_path(checkpointed_df)
    fs.deleteOnExit(hadoop_path)
    return checkpointed_df


def checkpoint_rdd(rdd: RDD) -> RDD:
    """Checkpoint an RDD like :func:`checkpoint`, and also cache it for repeated reads."""
    rdd.persist().checkpoint()
    rdd.count()
    fs, hadoop_path = _resolve_checkpoint_path(rdd)
    fs.deleteOnExit(hadoop_path)
    return rdd


def delete_checkpoint(checkpointed: DataFrame | RDD) -> None:
    """Delete the files of a checkpoint created by this module. It must not be read afterwards."""
    fs, hadoop_path = _resolve_checkpoint_path(checkpointed)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def _resolve_checkpoint_path(checkpointed: DataFrame | RDD) -> tuple:
    if isinstance(checkpointed, RDD):
        return folders.resolve(SparkSession.active(), checkpointed.getCheckpointFile())
    path = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    return folders.resolve(checkpointed.sparkSession, path)


def write_scratch(
    spark: SparkSession, prefix: str, write_fn: Callable[[str], None]
) -> str:
    """Call ``write_fn`` on a new scratch path and return the path, which is deleted on exit."""
    path = new_scratch_path(spark, prefix)
    write_fn(path)
    fs, hadoop_path = folders.resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table, allowing column pruning on later reads."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        write_scratch(spark, prefix, df.write.parquet)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def cached_rdd(rdd: RDD) -> Iterator[RDD]:
    """Cache an RDD within a ``with`` block, like :func:`cached`."""
    try:
        yield rdd.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rdd.unpersist()


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising an error if it has more than ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(f"more than {max_rows:,} {description}")
    return rows


def collect_bounded_arrow(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, with the same row limit as :func:`collect_bounded`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"more than {max_rows:,} {description}")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows that Spark can read without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def parallel_map(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``job(item)`` for all items concurrently in the caller's job group and scheduler pool."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently and return their results in order."""
    return parallel_map(spark, lambda job: job(), jobs)
