"""Tests for melting tables that are too wide for whole-stage codegen."""

from creditloom.operators.reshape import melt_numbers

COLUMNS = [f"c{i}" for i in range(150)]


def test_melting_wide_table_uses_whole_stage_codegen(spark, tmp_path, capsys):
    exprs = [f"nullif(id + {i}, 7) AS {name}" for i, name in enumerate(COLUMNS)]
    spark.range(3, numPartitions=1).selectExpr("id", *exprs).write.parquet(
        f"{tmp_path}/wide"
    )
    long_df = melt_numbers(spark.read.parquet(f"{tmp_path}/wide"), COLUMNS, keep=["id"])
    assert long_df.collect() == [
        (row_id, i, None if row_id + i == 7 else row_id + i, name)
        for row_id in range(3)
        for i, name in enumerate(COLUMNS)
    ]
    long_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "* Generate" in plan and "Filter" not in plan


def test_melting_no_columns_returns_no_rows(spark):
    assert melt_numbers(spark.range(3), [], keep=["id"]).count() == 0
