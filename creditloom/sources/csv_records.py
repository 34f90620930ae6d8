"""Read CSV files from multiple sources, each with its own header, without dropping any records.

A text scan finds each file's header and whether the file is splittable across tasks. This yields a
layout table with the position of each requested column in each file. Spark's CSV reader then parses
the files positionally, in one scan for splittable files and one for multiline files, and the
records are joined to the layout table. No per-file data is collected to the driver.
"""

import csv
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from posixpath import basename
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    min_by,
    mode,
    monotonically_increasing_id,
    struct,
    trim,
    udf,
)

from creditloom.functions import fields, sql
from creditloom.operators.ordering import number_rows
from creditloom.operators.reshape import union_all
from creditloom.runtime import create_local_df, materialize, ship_package
from creditloom.sources import folders
from creditloom.sources.csv_files import (
    SURPLUS,
    csv_texts,
    ends_inside_quotes,
    field_count,
    typed,
)

# Maximum files per micro-batch. Per-file metadata tables are broadcast up to this file count.
MAX_FILES = 50_000

FILE_NAME = "file_name"
FILE_NO = "_file_no"
RECORD_NO = "_record_no"
ABSENT = "_absent"

# Header lines are truncated to this length, which the csv module can always parse.
_MAX_HEADER_CHARS = 131_072
_LAYOUT_SCHEMA = (
    f"{FILE_NAME} string, {ABSENT} array<string>, _places array<int>, _width int"
)
_RECORDS_SCHEMA = (
    "_uri string, _line_breaks boolean, _block long, _read_no long, _count int, "
    "_fields array<string>"
)
_POSITION_COLUMNS = (FILE_NO, "_block", "_read_no")


def read_csv_records(
    spark: SparkSession,
    input_dir: str,
    column_types: Mapping[str, str],
    paths: Sequence[str] | None = None,
    project_fn: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Read one row per CSV record from the files under ``input_dir``, or only ``paths`` within it.

    Columns in ``column_types`` are matched by name, case-insensitively. Missing or unparseable
    values become null. The result also includes ``FILE_NAME`` (relative to ``input_dir``),
    ``FILE_NO`` (1-based, ordered by name), ``RECORD_NO`` (1-based within each file), ``ABSENT``
    (columns missing from the header) and ``SURPLUS`` (whether the record has extra fields).

    Records are materialized before ``RECORD_NO`` is assigned. To write less data,
    ``project_fn(records, keep)`` may map each record to one narrower row that retains the ``keep``
    columns.
    """
    ship_package(spark)
    source_paths = list(map(_escape_glob, paths or [input_dir]))
    root = folders.absolute_path(spark, input_dir)
    layouts = _parse_file_layouts(
        _read_header_lines(spark, source_paths), root, list(column_types)
    )
    # Parsing is cheapest when the schema matches the record width, so use the most common width.
    file_groups = layouts.groupBy("_line_breaks").agg(
        count("*").alias("files"),
        greatest(mode("_width"), F.max(array_max("_places")) + 1).alias("width"),
        F.min("_size").alias("smallest"),
        F.max("_size").alias("largest"),
    )
    file_groups = file_groups.collect()

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return (
            broadcast(df)
            if sum(group.files for group in file_groups) <= MAX_FILES
            else df
        )

    scans = [_scan(spark, source_paths, group) for group in file_groups]
    records = union_all([create_local_df(spark, [], _RECORDS_SCHEMA), *scans])
    files = maybe_broadcast(number_rows(layouts, [], ["_uri"], FILE_NO))
    typed_df = _select_typed_columns(
        records.join(files, ["_uri", "_line_breaks"]), column_types
    )
    if project_fn:
        typed_df = project_fn(typed_df, _POSITION_COLUMNS)
    return _with_record_numbers(materialize(typed_df, "records"), maybe_broadcast)


def _select_typed_columns(
    records: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Select and cast the requested fields. Arrow parses doubles in bulk, far faster than casts."""
    non_double_types = {
        name: data_type
        for name, data_type in column_types.items()
        if data_type != "double"
    }
    double_columns = [
        sql.identifier(name) for name in column_types if name not in non_double_types
    ]
    field_exprs = {
        c: f"get(_fields, _places[{i}]) AS {sql.identifier(c)}"
        for i, c in enumerate(column_types)
    }
    selected_df = records.selectExpr(
        *(
            FILE_NAME,
            ABSENT,
            f"_count > _width AS {SURPLUS}",
            *_POSITION_COLUMNS,
            "_fields",
            "_places",
        ),
        *map(field_exprs.get, non_double_types),
    )
    if double_columns:
        selected_df = _parse_doubles(
            selected_df,
            np.array([name not in non_double_types for name in column_types]),
        )
    expanded_df = selected_df.selectExpr(
        "*", *[f"get(_doubles, {i}) AS {c}" for i, c in enumerate(double_columns)]
    )
    return typed(
        expanded_df.drop("_fields", "_places", "_doubles"),
        non_double_types,
        strict=False,
    )


def _parse_doubles(records: DataFrame, double_mask: np.ndarray) -> DataFrame:
    """Parse the fields in ``double_mask`` into ``_doubles``, dropping ``_fields`` and ``_places``.

    Uses ``mapInArrow`` because Spark would inline a UDF at every reference to its result and copy
    its arguments each time.
    """
    num_doubles = int(double_mask.sum())
    passthrough_df = records.drop("_fields", "_places")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = (
                batch["_places"].flatten().filter(np.tile(double_mask, len(batch)))
            )
            row_offsets = batch["_fields"].offsets.to_numpy()[:-1].repeat(num_doubles)
            values = fields.parsed_doubles(
                batch["_fields"].values.take(pc.add(positions, row_offsets))
            )
            doubles = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype="i4") * num_doubles, values
            )
            yield batch.drop_columns(["_fields", "_places"]).append_column(
                "_doubles", doubles
            )

    return records.mapInArrow(
        parse_batches, f"{passthrough_df.schema.toDDL()}, _doubles array<double>"
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _read_header_lines(spark: SparkSession, source_paths: list[str]) -> DataFrame:
    lines = spark.read.text(source_paths, recursiveFileLookup=True).where(
        trim("value") != ""
    )
    lines = lines.select(
        "value",
        col("_metadata.file_path").alias("_uri"),
        col("_metadata.file_size").alias("_size"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_read_no"),
        ends_inside_quotes("value").alias("_line_breaks"),
    )
    # Spark uses sort-based aggregation for strings, so reduce the input first.
    deduplicated_df = lines.mapInArrow(_drop_consecutive_duplicates, lines.schema)
    first_line = min_by("value", struct("_block", "_read_no"))
    return deduplicated_df.groupBy("_uri", "_size").agg(
        make_valid_utf8(first_line).substr(1, _MAX_HEADER_CHARS).alias("line"),
        bool_or("_line_breaks").alias("_line_breaks"),
    )


def _drop_consecutive_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop lines with the same file, block and unclosed-quote flag as the previous line."""
    for batch in batches:
        key_columns = batch.select(["_uri", "_block", "_line_breaks"]).columns
        file_changed, block_changed, quote_changed = (
            pc.not_equal(c[1:], c[:-1]) for c in key_columns
        )
        yield pa.concat_batches(
            [
                batch[:1],
                batch[1:].filter(
                    pc.or_(pc.or_(file_changed, block_changed), quote_changed)
                ),
            ]
        )


def _parse_file_layouts(
    header_lines: DataFrame, root: str, columns: Sequence[str]
) -> DataFrame:
    """Return each file's name, column count and the positions of the requested columns."""

    @udf(returnType=_LAYOUT_SCHEMA, useArrow=False)
    def parse_layout(uri: str, line: str) -> tuple:
        header = [name.lower() for name in next(csv.reader([line]))]
        position_by_name = {
            name: position for position, name in reversed(list(enumerate(header)))
        }
        positions = [position_by_name.get(name.lower()) for name in columns]
        missing_columns = [
            name for name, position in zip(columns, positions) if position is None
        ]
        path = unquote(urlparse(uri).path)
        name = basename(path) if path == root else path.removeprefix(f"{root}/")
        return name, missing_columns, positions, len(header)

    files = header_lines.withColumn("layout", parse_layout("_uri", "line"))
    return materialize(
        files.select("_uri", "_size", "_line_breaks", "layout.*"), "layouts"
    )


def _scan(spark: SparkSession, source_paths: list[str], kind: Row) -> DataFrame:
    """Read the records of one file group (splittable or multiline), described by ``kind``.

    Other files in the same size range are also read; the layout join drops their records.
    """
    column_names = [f"_{i}" for i in range(kind.width)]
    multiline = kind["_line_breaks"]
    raw_df = csv_texts(
        spark, source_paths, column_names, multiline, recursiveFileLookup=True
    )
    return raw_df.where(
        col("_metadata.file_size").between(kind.smallest, kind.largest)
    ).select(
        col("_metadata.file_path").alias("_uri"),
        lit(multiline).alias("_line_breaks"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_read_no"),
        field_count(column_names).alias("_count"),
        expr(sql.array(column_names, "STRING")).alias("_fields"),
    )


def _with_record_numbers(
    records: DataFrame, maybe_broadcast: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``RECORD_NO`` using one offset per file block, as IDs within a block are consecutive."""
    block_stats = records.groupBy(FILE_NO, "_block").agg(
        F.max("_read_no").alias("last"), count("*").alias("size")
    )
    running_count = F.sum("size").over(Window.partitionBy(FILE_NO).orderBy("_block"))
    offsets = block_stats.select(
        FILE_NO, "_block", (running_count - col("last")).alias(RECORD_NO)
    )
    joined_df = records.join(maybe_broadcast(offsets), [FILE_NO, "_block"])
    numbered_df = joined_df.withColumn(RECORD_NO, col(RECORD_NO) + col("_read_no"))
    return numbered_df.drop("_block", "_read_no")
