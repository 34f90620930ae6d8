"""Applicant features updated incrementally from history streams."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from creditloom.domain import INSTALLMENTS, APPLICANT_KEY
from creditloom.operators import rollup
from creditloom.operators.columns import fill_zero
from creditloom.plans.features import (
    CREDIT,
    DEBT,
    OVERDUE,
    debt_ratio_aggregates,
    get_history_numeric_columns,
)
from creditloom.runtime import cached
from creditloom.sources.keyed_table import KeyedTable
from creditloom.streaming.job import StreamJob, build_upsert_job, upsert_changes

_STATUS_COLUMN = "name_contract_status"


def installment_means(payments: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that maintains each applicant's payment count and numeric column means."""
    features = {
        INSTALLMENTS.prefix + column: column
        for column in get_history_numeric_columns(payments)
    }
    means = payments.groupBy(APPLICANT_KEY).agg(
        count("*").alias("payment_rows"), *rollup.mean_aggregates(features)
    )
    return build_upsert_job(
        fill_zero(means, features), APPLICANT_KEY, output_dir, "features"
    )


def bureau_debt_profile(reports: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that maintains each applicant's bureau features.

    These are the loan count, the exact number of distinct loan types and both debt ratios.
    """
    amount_sums = {column: rollup.total(column) for column in (CREDIT, DEBT, OVERDUE)}
    totals_by_type = reports.groupBy(APPLICANT_KEY, "credit_type").agg(
        count("*").alias("row_count"), *rollup.alias_aggregates(amount_sums)
    )

    def compute_profile(totals: DataFrame) -> DataFrame:
        return totals.groupBy(APPLICANT_KEY).agg(
            F.sum("row_count").alias("bureau_loan_count"),
            count("credit_type").alias("bureau_loan_types"),
            *rollup.alias_aggregates(debt_ratio_aggregates()),
        )

    return _build_category_features_job(
        totals_by_type, "credit_type", compute_profile, [APPLICANT_KEY], output_dir
    )


def pos_status_shares(balances: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that maintains each applicant's share of rows for every observed loan status."""
    by_status = balances.groupBy(APPLICANT_KEY, _STATUS_COLUMN).agg(
        count("*").alias("row_count")
    )

    def compute_shares(totals: DataFrame) -> DataFrame:
        return rollup.with_category_shares(totals, [APPLICANT_KEY], _STATUS_COLUMN)

    return _build_category_features_job(
        by_status,
        _STATUS_COLUMN,
        compute_shares,
        [APPLICANT_KEY, _STATUS_COLUMN],
        output_dir,
    )


def _build_category_features_job(
    aggregated_df: DataFrame,
    category_column: str,
    derive_features: Callable[[DataFrame], DataFrame],
    feature_key: Sequence[str],
    output_dir: str,
) -> StreamJob:
    """Build a job for features that depend on all of an applicant's per-category totals.

    State is one fixed-size row per applicant and category. Each micro-batch upserts the changed
    totals, then recomputes the features for the affected applicants only.
    """
    spark = aggregated_df.sparkSession
    totals = KeyedTable(spark, f"{output_dir}/totals", [APPLICANT_KEY, category_column])
    features = KeyedTable(spark, f"{output_dir}/features", feature_key)

    def store_batch(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            upsert_changes(totals, updates_df, batch_id)
            features.upsert(
                derive_features(totals.read(among=updates_df.select(APPLICANT_KEY))),
                str(batch_id),
            )

    return StreamJob(aggregated_df, output_dir, store_batch, features.read)
