"""Binary classification metrics for defaults (label 1) versus repaid loans (label 0).

The operators take a table with a label and any number of score columns, evaluate all scores in the
same scans and name them in ``score_name``. A row with a missing score is skipped for that score.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    rint,
    row_number,
    struct,
    try_divide,
    when,
)

from creditloom.functions import scalar, sql
from creditloom.operators.ordering import SLICE_COLUMN, running_sums, slice_by_range
from creditloom.operators.quantiles import sketch_quantiles
from creditloom.operators.reshape import (
    aggregate_over_grid,
    melt,
    melt_numbers,
    lookup_name,
    aggregate_per_column,
)
from creditloom.runtime import delete_checkpoint

# Quantile cuts per class for the approximate curves: 4 * 241 bins stay under 1,000 points, and no
# bin with multiple distinct scores holds more than 1/240 of a class, plus the sketch's rank error.
_SKETCH_CUTS = 240
_SKETCH_RANK_ERROR = 0.0004

# Bounds are widened by this much, so that they also hold after floating-point rounding.
_ROUNDING_MARGIN = 1e-12


def _melt_scores(
    df: DataFrame, scores: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    return melt_numbers(df, scores, keep).where(col("value").isNotNull())


def _class_counts(label: str) -> list[Column]:
    return [
        count_if(col(label) == 1).alias("defaults"),
        count_if(col(label) == 0).alias("repaid"),
    ]


def _score_name(scores: Sequence[str]) -> Column:
    return lookup_name("column_no", scores).alias("score_name")


def _count_by_bin(
    df: DataFrame,
    scores: Sequence[str],
    label: str,
    bin_index: Column,
    n_bins: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Count classes per score and zero-based ``bin_index`` of ``value``, including empty bins."""
    binned = _melt_scores(df, scores, [label]).withColumn("bin", bin_index.cast("int"))
    grid = df.sparkSession.range(len(scores) * n_bins, numPartitions=1).selectExpr(
        f"INT(id DIV {n_bins}) AS column_no", f"INT(id % {n_bins}) AS bin"
    )
    return aggregate_over_grid(grid, binned, *_class_counts(label), *extra_aggs)


def _add_cross_run_wins(runs: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Add to ``wins`` the concordant pairs of a run's defaults with repaid loans in lower runs."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    repaid_below = coalesce(F.sum("repaid").over(preceding_window), lit(0)).cast(
        "double"
    )
    return runs.withColumn("wins", col("wins") + col("defaults") * repaid_below)


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _sum_per_score(
    df: DataFrame, scores: Sequence[str], *sum_exprs: Column
) -> DataFrame:
    totals = aggregate_per_column(df, scores, *sum_exprs).fillna(
        0, ["defaults", "repaid"]
    )
    return totals.withColumnRenamed("column_name", "score_name")


def _pairs() -> Column:
    return col("defaults").cast("double") * col("repaid")


def roc_auc(
    df: DataFrame, scores: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact area under the ROC curve per score and group; tied pairs count as half.

    The AUC is null if a class is absent. Without ``by``, every score has a row. Pairs are counted
    within range partitions and then across them, so no task has to process a whole group.
    """
    return _auc_from_ties(_range_partition_ties(df, scores, label, by), scores, by)


def _range_partition_ties(
    df: DataFrame, scores: Sequence[str], label: str, by: Sequence[str]
) -> DataFrame:
    group_keys = ["column_no", *by]
    ties = (
        _melt_scores(df, scores, [label, *by])
        .groupBy(*group_keys, "value")
        .agg(*_class_counts(label))
    )
    return slice_by_range(ties, group_keys, ["value"])


def _auc_from_ties(
    ties: DataFrame, scores: Sequence[str], by: Sequence[str]
) -> DataFrame:
    group_keys = ["column_no", *by]
    sum_exprs = _sums("defaults", "repaid", "wins")
    partitioned_df = ties.withColumn("wins", _pairs() / 2)
    local_counts = _add_cross_run_wins(
        partitioned_df, [*group_keys, SLICE_COLUMN], "value"
    )
    global_counts = _add_cross_run_wins(
        local_counts.groupBy(*group_keys, SLICE_COLUMN).agg(*sum_exprs),
        group_keys,
        SLICE_COLUMN,
    )
    if by:
        totals = global_counts.groupBy(*group_keys).agg(_score_name(scores), *sum_exprs)
    else:
        totals = _sum_per_score(global_counts, scores, *sum_exprs)
    auc = try_divide("wins", _pairs())
    return totals.select("score_name", *by, "defaults", "repaid", auc.alias("auc"))


def auc_values(
    df: DataFrame, scores: Sequence[Column], label: str
) -> list[float | None]:
    """Return the exact AUC of each score expression, in input order."""
    names = [f"score_{i}" for i in range(len(scores))]
    scored = df.select(
        label, *[score.alias(name) for score, name in zip(scores, names)]
    )
    ties = _range_partition_ties(scored, names, label, by=())
    auc_by_name = {
        row.score_name: row.auc for row in _auc_from_ties(ties, names, by=()).collect()
    }
    delete_checkpoint(ties)
    return [auc_by_name[name] for name in names]


def roc_curve(
    df: DataFrame, scores: Sequence[str], label: str, drop_intermediate: bool = True
) -> DataFrame:
    """Compute the exact ROC curve: the origin, then one point per distinct score, descending.

    ``drop_intermediate`` drops interior points whose incoming and outgoing steps are equal.
    """
    group_keys, order_by = ["column_no"], ["descent"]
    threshold_counts = (
        _melt_scores(df, scores, [label])
        .groupBy("column_no", col("value").alias("threshold"))
        .agg(*_class_counts(label))
        .withColumn("descent", -col("threshold"))
    )
    partitioned_df = slice_by_range(threshold_counts, group_keys, order_by)
    totals = partitioned_df.groupBy("column_no").agg(
        F.sum("defaults").alias("all_defaults"),
        F.sum("repaid").alias("all_repaid"),
        F.max("threshold").alias("highest"),
    )

    step = struct("defaults", "repaid")
    counts = {"true_positives": col("defaults"), "false_positives": col("repaid")}
    points = running_sums(
        partitioned_df, group_keys, order_by, counts, ahead={"next_step": step}
    )
    if drop_intermediate:
        is_first = expr("true_positives = defaults AND false_positives = repaid")
        points = points.where(is_first | ~step.eqNullSafe(col("next_step")))
    points = running_sums(points, group_keys, order_by, {"points_before": lit(1)})
    origins = totals.selectExpr(
        "column_no",
        "highest + 1 AS threshold",
        "0L AS points_before",
        "0L AS true_positives",
        "0L AS false_positives",
    )
    # The totals are safe to broadcast: one row per score.
    curve = (
        points.select(origins.columns)
        .union(origins)
        .join(broadcast(totals), "column_no")
    )
    return curve.select(
        _score_name(scores),
        (col("points_before") + 1).alias("point_no"),
        "threshold",
        "false_positives",
        "true_positives",
        try_divide("false_positives", "all_repaid").alias("fpr"),
        try_divide("true_positives", "all_defaults").alias("tpr"),
    )


def _count_by_prediction(
    df: DataFrame, scores: Sequence[str], label: str, threshold: float
) -> DataFrame:
    return _count_by_bin(df, scores, label, scalar.predict_label("value", threshold), 2)


def misclassification_rate(
    df: DataFrame, scores: Sequence[str], label: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the percentage of rows misclassified by predicting a default above the threshold."""
    error_count = when(col("bin") == 1, col("repaid")).otherwise(col("defaults"))
    return (
        _count_by_prediction(df, scores, label, threshold)
        .groupBy(_score_name(scores))
        .agg(
            F.sum(expr("defaults + repaid")).alias("applicants"),
            F.sum(error_count).alias("wrong"),
        )
        .withColumn("error_percent", scalar.percent("wrong", "applicants"))
    )


def confusion_matrices(
    df: DataFrame, scores: Sequence[str], label: str, threshold: float = 0.5
) -> DataFrame:
    """Return all four cells per score, as counts and normalized by actual and predicted class."""

    def normalize_by(class_column: str) -> Column:
        class_total = F.sum("applicants").over(
            Window.partitionBy("score_name", class_column)
        )
        return try_divide("applicants", class_total)

    cells = _count_by_prediction(df, scores, label, threshold).select(
        _score_name(scores),
        col("bin").alias("predicted"),
        posexplode(array("repaid", "defaults")).alias("actual", "applicants"),
    )
    return cells.repartition("score_name").select(
        "score_name",
        "actual",
        "predicted",
        "applicants",
        normalize_by("actual").alias("recall_share"),
        normalize_by("predicted").alias("precision_share"),
    )


def threshold_sweep(df: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    """Compute error rate, recall and precision when flagging scores above each whole percentage."""
    # A row's bin is the number of thresholds it exceeds. Only the nearest one needs a comparison.
    nearest_percent = rint(least(greatest("value", lit(0.0)), lit(1.0)) * 100)
    thresholds_exceeded = nearest_percent + (col("value") > nearest_percent / 100).cast(
        "int"
    )
    bin_window = Window.partitionBy("column_no").orderBy("bin")
    negative_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    positive_window = bin_window.rowsBetween(1, Window.unboundedFollowing)
    counts = _count_by_bin(df, scores, label, thresholds_exceeded, 102).select(
        _score_name(scores),
        col("bin").alias("cut_percent"),
        F.sum("defaults").over(positive_window).alias("true_positives"),
        F.sum("repaid").over(positive_window).alias("false_positives"),
        F.sum("defaults").over(negative_window).alias("false_negatives"),
        F.sum("repaid").over(negative_window).alias("true_negatives"),
    )
    tp, fp, fn, tn = (col(name) for name in counts.columns[2:])
    return counts.where(col("cut_percent") <= 100).withColumns(
        {
            "error_percent": scalar.percent(fp + fn, tp + fp + fn + tn),
            "recall_share": try_divide(tp, tp + fn),
            "precision_share": try_divide(tp, tp + fp),
        }
    )


def reliability_table(
    df: DataFrame, scores: Sequence[str], label: str, n_bins: int = 10
) -> DataFrame:
    """Compare mean score with observed default rate in equal-width bins from 0 to 1."""
    bin_index = floor(
        least(greatest(col("value") * n_bins, lit(0.0)), lit(n_bins - 1.0))
    )
    counts = _count_by_bin(
        df, scores, label, bin_index, n_bins, avg("value").alias("mean_score")
    )
    applicants = col("defaults") + col("repaid")
    return counts.select(
        _score_name(scores),
        (col("bin") + 1).alias("bin"),
        applicants.alias("applicants"),
        "defaults",
        "mean_score",
        try_divide("defaults", applicants).alias("default_rate"),
    )


def _count_by_quantile_bin(
    df: DataFrame, scores: Sequence[str], label: str
) -> DataFrame:
    """Compute exact class counts in fewer than 1,000 ordered bins per score.

    Bin edges are approximate quantiles of each class. Each of these values gets its own bin, so a
    heavily tied score is never merged with neighbouring scores.
    """
    value_cols = [f"value_{i}" for i in range(len(scores))]
    bin_cols = [f"cell_{i}" for i in range(len(scores))]
    probabilities = np.linspace(0, 1, _SKETCH_CUTS + 1)
    by = ["column_no", label]
    sketches = sketch_quantiles(
        _melt_scores(df, scores, [label]), by, probabilities, _SKETCH_RANK_ERROR
    )
    edges = [{-np.inf, 0.0, np.inf} for _ in scores]
    for i, quantiles in sketches.select("column_no", "quantiles").collect():
        edges[i].update(quantiles, np.nextafter(quantiles, np.inf).tolist())

    # Adding 0 normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as distinct.
    numeric_df = df.selectExpr(label, *[f"{sql.number(s)} + 0D" for s in scores]).toDF(
        label, *value_cols
    )
    bucketizer = Bucketizer(
        splitsArray=[sorted(score_edges) for score_edges in edges],
        inputCols=value_cols,
        outputCols=bin_cols,
    )
    struct_exprs = {
        s: f"struct({v} AS score, {b} AS cell)"
        for s, v, b in zip(scores, value_cols, bin_cols)
    }
    return (
        melt(
            bucketizer.transform(numeric_df),
            struct_exprs,
            "STRUCT<score DOUBLE, cell DOUBLE>",
            [label],
        )
        .where(col("value.score").isNotNull())
        .groupBy("column_no", "value.cell")
        .agg(
            *_class_counts(label),
            F.min("value.score").alias("lowest"),
            F.max("value.score").alias("highest"),
        )
    )


def approx_roc_auc(df: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    """Estimate the AUC with guaranteed bounds at most 0.005 apart, using two scans and no sort.

    Only pairs within a bin of multiple distinct scores have an unknown order. The lower bound
    counts none of them as concordant, and the upper bound counts all of them.
    """
    uncertainty = when(col("lowest") < col("highest"), _pairs() / 2).otherwise(0.0)
    bin_counts = _count_by_quantile_bin(df, scores, label).withColumns(
        {"wins": _pairs() / 2, "doubt": uncertainty}
    )
    bin_counts = _add_cross_run_wins(bin_counts, ["column_no"], "cell")
    margin = col("doubt") + _ROUNDING_MARGIN * _pairs()
    return _sum_per_score(
        bin_counts, scores, *_sums("defaults", "repaid", "wins", "doubt")
    ).select(
        "score_name",
        "defaults",
        "repaid",
        try_divide("wins", _pairs()).alias("auc_estimate"),
        try_divide(greatest(col("wins") - margin, lit(0.0)), _pairs()).alias("auc_low"),
        try_divide(least(col("wins") + margin, _pairs()), _pairs()).alias("auc_high"),
    )


def approx_roc_curve(df: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    """Return at most 1,000 exact points of each ROC curve, within 0.005 of every omitted point."""
    bin_counts = _count_by_quantile_bin(df, scores, label)
    descending_window = Window.partitionBy("column_no").orderBy(desc("cell"))
    full_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def cumulative_rate(column: str) -> Column:
        return try_divide(
            F.sum(column).over(descending_window), F.sum(column).over(full_window)
        )

    points = bin_counts.select(
        "*",
        row_number().over(descending_window).alias("place"),
        cumulative_rate("repaid").alias("fpr"),
        cumulative_rate("defaults").alias("tpr"),
    ).dropna(subset=["fpr", "tpr"])
    point = "struct(place + 1 AS point_no, lowest AS threshold, fpr, tpr)"
    origin_threshold = "highest + greatest(1D, abs(highest) * 1e-9)"
    origin = (
        f"struct(1 AS point_no, {origin_threshold} AS threshold, 0D AS fpr, 0D AS tpr)"
    )
    return points.select(
        _score_name(scores),
        inline(expr(f"IF(place = 1, array({origin}, {point}), array({point}))")),
    )
