"""Update each new applicant's default probability as their history arrives.

The five history streams are unioned and aggregated, with one row of sums and counts per applicant
in Spark's state store. Each micro-batch therefore emits the complete history features of the
affected applicants, and only those applicants are rescored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    size,
    try_divide,
)

from creditloom.domain import BUREAU, HISTORY_TABLES, APPLICANT_KEY, PREVIOUS
from creditloom.functions import scalar
from creditloom.operators import rollup
from creditloom.operators.columns import fill_zero, prefix_columns, project
from creditloom.plans.applicant_model import ApplicantModel
from creditloom.plans.features import (
    FeatureTable,
    debt_ratio_aggregates,
    build_feature_table,
    prefilter_history,
)
from creditloom.plans.scoring import DEFAULT_THRESHOLD
from creditloom.runtime import cached, create_local_df
from creditloom.sources.keyed_table import KeyedTable
from creditloom.streaming.job import StreamJob

_TABLE = "_table"
_ROWS = "history_rows"
_INITIAL = "initial_probability"


def build_applicant_risk_job(
    applications: DataFrame,
    history: Mapping[str, DataFrame],
    model: ApplicantModel,
    output_dir: str,
) -> StreamJob:
    """Score ``applications`` with no history, and build a job to rescore them from ``history``.

    The first call writes the initial scores; later calls resume. The model is never refitted.
    Late and duplicate rows are included, and rows for other applicants are ignored.
    """
    spark = applications.sparkSession
    empty_history = {
        name: create_local_df(spark, [], df.schema.toDDL())
        for name, df in history.items()
    }
    feature_table = build_feature_table(applications, empty_history, model.shares)
    history_columns = [
        c
        for c in model.preparation.inputs
        if feature_table.sources.get(c) in HISTORY_TABLES
    ]
    static_columns = [c for c in model.preparation.inputs if c not in history_columns]

    applicants = KeyedTable(spark, f"{output_dir}/applicants", [APPLICANT_KEY])
    scores = KeyedTable(spark, f"{output_dir}/scores", [APPLICANT_KEY])
    initial_scores = model.probabilities(
        feature_table.rows, [APPLICANT_KEY]
    ).withColumnRenamed("probability", _INITIAL)
    applicants.upsert(
        project(feature_table.rows, [APPLICANT_KEY, *static_columns]).join(
            initial_scores, APPLICANT_KEY
        ),
        "initial",
    )
    initial_columns = {_ROWS: lit(0).cast("long"), "probability": col(_INITIAL)}
    scores.upsert(
        _with_predictions(applicants.read().withColumns(initial_columns)), "initial"
    )

    def store_batch(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            features_df = applicants.read(among=updates_df.select(APPLICANT_KEY)).join(
                updates_df, APPLICANT_KEY
            )
            rescored_df = model.probabilities(
                features_df, [APPLICANT_KEY, _ROWS, _INITIAL]
            )
            scores.upsert(_with_predictions(rescored_df), str(batch_id))

    aggregates = _history_aggregates(feature_table)
    aggregated_df = (
        _union_history_streams(prefilter_history(applications, history))
        .groupBy(APPLICANT_KEY)
        .agg(
            count("*").alias(_ROWS),
            *[aggregates[name].alias(name) for name in history_columns],
        )
    )
    return StreamJob(
        fill_zero(aggregated_df, history_columns), output_dir, store_batch, scores.read
    )


def _union_history_streams(history: Mapping[str, DataFrame]) -> DataFrame:
    """Union the streams, prefixing non-key columns by table name. Missing columns are null."""
    union_df, *other_dfs = (
        prefix_columns(df, f"{name}_", keep=[APPLICANT_KEY]).withColumn(
            _TABLE, lit(name)
        )
        for name, df in history.items()
    )
    for other_df in other_dfs:
        union_df = union_df.unionByName(other_df, allowMissingColumns=True)
    return union_df


def _history_aggregates(feature_table: FeatureTable) -> dict[str, Column]:
    """Return each history feature's aggregate expression over :func:`_union_history_streams`."""
    row_counts = {name: count_if(col(_TABLE) == name) for name in HISTORY_TABLES}
    mean_columns = {
        name: f"{feature_table.sources[name]}_{column}"
        for name, column in feature_table.averaged.items()
    }
    aggregates = dict(zip(mean_columns, rollup.mean_aggregates(mean_columns)))
    for share in feature_table.shares:
        condition = share._replace(
            column_name=f"{share.table_name}_{share.column_name}"
        ).condition
        aggregates[share.feature] = try_divide(
            count_if(expr(condition)), row_counts[share.table_name]
        )
    return aggregates | {
        "bureau_loan_count": row_counts[BUREAU.name],
        "bureau_loan_types": size(collect_set(f"{BUREAU.name}_credit_type")),
        "prev_app_count": row_counts[PREVIOUS.name],
        **debt_ratio_aggregates(f"{BUREAU.name}_"),
    }


def _with_predictions(scored_df: DataFrame) -> DataFrame:
    label, initial_label = (
        scalar.predict_label(c, DEFAULT_THRESHOLD) for c in ("probability", _INITIAL)
    )
    label_changed = (label != initial_label).alias("verdict_changed")
    return scored_df.select(
        APPLICANT_KEY,
        _ROWS,
        _INITIAL,
        "probability",
        label.alias("predicted"),
        label_changed,
    )
