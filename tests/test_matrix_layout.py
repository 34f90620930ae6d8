"""Tests for the codegen method size limit used when building feature matrices."""

import numpy as np
import pytest

from creditloom import runtime
from creditloom.models import matrix
from creditloom.models.matrix import FEATURES_COLUMN, Matrix

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def lay_out(spark) -> Matrix:
    df = spark.range(3).selectExpr("id", "INT(id % 2) AS y", "id / 2 AS a")
    return Matrix.lay_out(df, "id", "y", ["a"])


@pytest.mark.parametrize("configured, used", [(None, "8000"), ("9000", "9000")])
def test_lay_out_sets_huge_method_limit_unless_configured(
    spark, monkeypatch, configured, used
):
    session, limits = spark.newSession(), []
    if configured:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, configured)

    def fake_checkpoint(df):
        limits.append(session.conf.get(HUGE_METHOD_LIMIT_KEY))
        return df

    monkeypatch.setattr(matrix, "checkpoint", fake_checkpoint)
    lay_out(session)
    assert (
        limits == [used] and session.conf.get(HUGE_METHOD_LIMIT_KEY, None) == configured
    )


def test_huge_method_limit_is_restored_when_outermost_context_exits(spark):
    session = spark.newSession()
    with runtime.short_methods(session):
        lay_out(session)
        assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
