"""Parse CSV files delivered as raw text, one row per file, each with its own header.

Spark's CSV reader applies one header to all files, silently repairs malformed quoting and does not
report line numbers. This module explodes files into lines and validates them with JVM-side regexes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    expr,
    posexplode,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from creditloom.functions import fields, sql

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = sql.string(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
_FIELD_AND_COMMA_PATTERN = sql.string(f"({_FIELD_PATTERN}),")


def _split_fields(line_expr: str) -> str:
    """Build SQL that splits a line into unquoted fields, or null on an unclosed or stray quote."""
    raw_fields_expr = (
        f"regexp_extract_all({line_expr} || ',', {_FIELD_AND_COMMA_PATTERN}, 1)"
    )
    unquote_expr = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE WHEN NOT contains({line_expr}, '"') THEN split({line_expr}, ',')
        WHEN {line_expr} RLIKE {_LINE_PATTERN} THEN transform({raw_fields_expr}, f -> {unquote_expr}) END"""


def split_lines(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode files into one row per non-empty data line.

    Returns the ``keep`` columns plus ``line_no``, ``text``, ``header``, ``fields`` and ``reason``.
    The header is line 1, and empty lines count toward line numbers. Missing-value tokens become
    null in ``fields``. ``reason`` is null unless the line is malformed.
    """
    lines = (
        files.select(*keep, split("content", r"\r?\n").alias("lines"))
        .withColumn("header", expr(_split_fields("lines[0]")))
        .select(*keep, "header", posexplode("lines").alias("index", "text"))
        .where("index > 0 AND text <> ''")
        # Distribute large files across tasks; the shuffle costs far less than parsing.
        .repartition(*keep, "index")
    )
    return lines.selectExpr(
        *keep,
        "index + 1 AS line_no",
        "text",
        "header",
        f"transform({_split_fields('text')}, f -> {fields.present('f')}) AS fields",
    ).withColumn(
        "reason",
        when(col("header").isNull(), "unclosed or stray quote in the header")
        .when(col("fields").isNull(), "unclosed or stray quote")
        .when(size("fields") > size("header"), "more fields than the header"),
    )


def parse_lines(
    files: DataFrame,
    schema: StructType,
    required_columns: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Parse each data line into typed columns, with its first validation error in ``reason``.

    Columns are matched by exact name against each file's header; missing columns are null.
    """
    raw_columns = {field.name: f"raw_{i}" for i, field in enumerate(schema)}
    metadata_columns = [*keep, "line_no", "text", "reason"]
    raw_df = split_lines(files, keep).selectExpr(
        *metadata_columns,
        *[
            f"get(fields, INT(array_position(header, {sql.string(name)})) - 1) AS {raw_name}"
            for name, raw_name in raw_columns.items()
        ],
    )
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    typed_df = raw_df.withColumns(
        {c: expr(fields.parsed(raw_columns[c], column_types[c])) for c in column_types}
    )
    missing_errors = [
        when(col(raw_columns[name]).isNull(), f"no {name}") for name in required_columns
    ]
    type_errors = [
        when(
            col(raw_columns[name]).isNotNull() & col(name).isNull(),
            f"{name} is not {data_type}",
        )
        for name, data_type in column_types.items()
        if data_type != "string"
    ]
    return typed_df.withColumn(
        "reason", coalesce("reason", *missing_errors, *type_errors)
    ).select(*metadata_columns, *column_types)


def infer_schemas(files: DataFrame, file_id_column: str) -> DataFrame:
    """Infer the narrowest compatible type and count missing values for each column of each file."""
    cells = split_lines(files, [file_id_column]).select(
        file_id_column,
        posexplode(when(col("reason").isNull(), arrays_zip("header", "fields"))),
    )
    return cells.groupBy(
        file_id_column,
        (col("pos") + 1).alias("column_no"),
        col("col.header").alias("column_name"),
    ).agg(
        expr(fields.inferred_type("col.fields")).alias("inferred_type"),
        count("*").alias("row_count"),
        count_if(col("col.fields").isNull()).alias("missing_count"),
    )
