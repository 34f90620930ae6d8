"""Probability calibration with Platt scaling, which fits a sigmoid to model scores.

See Platt (1999), "Probabilistic Outputs for Support Vector Machines", and Lin, Lin and Weng (2007),
"A Note on Platt's Probabilistic Outputs for Support Vector Machines".
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    stddev_pop,
    when,
)

from creditloom.functions import scalar
from creditloom.models.matrix import Matrix, Model, ModelGrid
from creditloom.operators.profile import has_multiple_values
from creditloom.operators.reshape import (
    melt_numbers,
    lookup_double,
    aggregate_per_column,
    union_all,
)
from creditloom.operators.splits import FOLD, FOLDS
from creditloom.runtime import cached

_MAX_PASSES = 100

# A fit converges once the predicted improvement is below this fraction of the loss. The final
# step is still applied, and Newton's quadratic convergence squares the remaining error.
_TOLERANCE = 1e-12


class Sigmoid(NamedTuple):
    """Platt scaling parameters for the probability 1 / (1 + exp(a * score + b))."""

    a: float
    b: float

    def probability(self, score: Column) -> Column:
        return 1.0 / (1.0 + exp(score * self.a + self.b))


@dataclass(frozen=True)
class CalibratedModel:
    """An ensemble of per-fold (model, sigmoid) pairs that averages their default probabilities."""

    folds: tuple[tuple[Model, Sigmoid], ...]

    @property
    def features(self) -> tuple[str, ...]:
        """The ordered feature columns to assemble before scoring."""
        return self.folds[0][0].features

    def probability(self) -> Column:
        probabilities = [
            sigmoid.probability(model.score()) for model, sigmoid in self.folds
        ]
        return sum(probabilities[1:], probabilities[0]) / len(probabilities)

    def mean_score(self) -> Column:
        scores = [model.score() for model, _ in self.folds]
        return sum(scores[1:], scores[0]) / len(scores)


def calibrate_sigmoid(
    grid: ModelGrid, matrix: Matrix, num_folds: int = FOLDS
) -> list[CalibratedModel]:
    """Fit one calibrated model per grid point on training rows that have a ``fold`` column.

    Each fold's model is trained on the other folds, and its sigmoid on the held-out fold.
    """
    fold_ids = range(1, num_folds + 1)
    models = grid.fit_without_each(matrix, fold_ids)
    score_cols = [f"score_{i}" for i in range(len(grid.settings))]

    def score_held_out_fold(fold_idx: int) -> DataFrame:
        scores = [
            model.score().alias(name)
            for model, name in zip(models[fold_idx], score_cols)
        ]
        scored_df = matrix.rows.where(col(FOLD) == fold_ids[fold_idx]).select(
            matrix.label, *scores
        )
        long_df = melt_numbers(scored_df, score_cols, keep=[matrix.label])
        return long_df.withColumn(
            "column_no", col("column_no") + fold_idx * len(score_cols)
        )

    held_out_df = union_all(map(score_held_out_fold, range(num_folds)))
    sigmoids = fit_sigmoids(held_out_df, num_folds * len(score_cols), matrix.label)
    return [
        CalibratedModel(tuple(zip(fold_models, sigmoids[grid_idx :: len(score_cols)])))
        for grid_idx, fold_models in enumerate(zip(*models))
    ]


def calibration_report(
    df: DataFrame, score_cols: Sequence[str], label: str
) -> DataFrame:
    """Report class counts, sigmoid parameters and mean calibrated probability per score column."""
    long_df = melt_numbers(df, score_cols, keep=[label])
    a, b = map(_lookup_by_score, zip(*fit_sigmoids(long_df, len(score_cols), label)))
    non_null_df = long_df.where(col("value").isNotNull())
    return aggregate_per_column(
        non_null_df,
        score_cols,
        count_if(col(label) == 1).alias("defaults"),
        count_if(col(label) == 0).alias("repaid"),
        when(count("value") > 0, a).alias("sigmoid_a"),
        when(count("value") > 0, b).alias("sigmoid_b"),
        avg(scalar.sigmoid(-(a * col("value") + b))).alias("mean_probability"),
    ).withColumnRenamed("column_name", "score_name")


def fit_sigmoids(long_df: DataFrame, num_scores: int, label: str) -> list[Sigmoid]:
    """Fit a sigmoid to each melted score column. A column with no values gets a constant 0.5.

    All fits share a single aggregation per Newton iteration.
    """
    with cached(long_df.select("column_no", "value", label).dropna()) as scores_df:
        summary_df = scores_df.groupBy("column_no").agg(
            count_if(col(label) == 1).alias("defaults"),
            count_if(col(label) == 0).alias("repaid"),
            avg("value").alias("centre"),
            when(has_multiple_values("value"), stddev_pop("value")).alias("spread"),
        )
        fits = {row.column_no: _NewtonFit(row) for row in summary_df.collect()}
        for _ in range(_MAX_PASSES):
            active_fits = {i: fit for i, fit in fits.items() if not fit.finished}
            if not active_fits:
                break
            for row in _loss_and_derivatives(
                scores_df, num_scores, label, active_fits
            ).collect():
                fits[row.column_no].advance(row)
    return [
        fits[i].sigmoid() if i in fits else Sigmoid(0.0, 0.0) for i in range(num_scores)
    ]


class _NewtonFit:
    """Damped Newton solver for the log-odds ``slope * z + intercept`` of a standardised score z."""

    def __init__(self, summary: Row):
        # Smoothed targets keep the optimum finite even when the score separates the classes.
        self.targets = (
            1 / (summary.repaid + 2),
            (summary.defaults + 1) / (summary.defaults + 2),
        )
        mean = np.average(self.targets, weights=(summary.repaid, summary.defaults))
        self.centre = summary.centre
        self.spread = summary.spread or 1.0
        self.finished = not summary.spread
        self.accepted = self.trial = np.array([0.0, math.log(mean / (1 - mean))])
        self.loss = math.inf

    def advance(self, trial_stats: Row) -> None:
        if trial_stats.loss > self.loss * (1 + _TOLERANCE):
            self.trial = (self.accepted + self.trial) / 2
            return
        self.accepted, self.loss = self.trial, trial_stats.loss
        gradient = np.array(trial_stats.gradient)
        step = np.linalg.lstsq(np.reshape(trial_stats.hessian, (2, 2)), gradient)[0]
        self.trial = self.accepted - step
        self.finished = gradient @ step <= _TOLERANCE * self.loss

    def sigmoid(self) -> Sigmoid:
        slope, intercept = (self.trial if self.finished else self.accepted).tolist()
        return Sigmoid(
            0.0 - slope / self.spread, slope * self.centre / self.spread - intercept
        )


def _lookup_by_score(values: Sequence[float | None]) -> Column:
    return lookup_double("column_no", values)


def _loss_and_derivatives(
    scores_df: DataFrame, num_scores: int, label: str, fits: dict[int, _NewtonFit]
) -> DataFrame:
    states = {
        i: (fit.centre, fit.spread, *fit.trial, *fit.targets) for i, fit in fits.items()
    }
    state_rows = [states.get(i, [None] * 6) for i in range(num_scores)]
    mean, stddev, slope, intercept, repaid_target, default_target = map(
        _lookup_by_score, zip(*state_rows)
    )
    z = col("z")
    p = col("p")
    target = col("smoothed")
    hessian = [F.sum(p * (1 - p) * factor) for factor in (z * z, z, z, 1)]
    return (
        scores_df.where(mean.isNotNull())
        .select(
            "column_no",
            ((col("value") - mean) / stddev).alias("z"),
            when(col(label) == 1, default_target)
            .otherwise(repaid_target)
            .alias("smoothed"),
        )
        .withColumn("log_odds", slope * z + intercept)
        .withColumn("p", scalar.sigmoid(col("log_odds")))
        .groupBy("column_no")
        .agg(
            F.sum(scalar.log_loss(col("log_odds"), target)).alias("loss"),
            array(F.sum((p - target) * z), F.sum(p - target)).alias("gradient"),
            array(*hessian).alias("hessian"),
        )
    )
