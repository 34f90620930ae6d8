"""Build the applicant feature table by joining applications to rollups of all five history tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, count_distinct

from creditloom.domain import (
    BUREAU,
    HISTORY,
    ID_COLUMNS,
    APPLICANT_KEY,
    PREVIOUS,
    TRAIN_TABLE,
    HistoryTable,
)
from creditloom.functions.names import make_safe_names
from creditloom.operators import columns, rollup
from creditloom.operators.categories import Category, category_values, fit_vocabulary
from creditloom.operators.reshape import union_all
from creditloom.plans.applications import DERIVED_FEATURES, with_derived_features

FEATURE_TABLE = "applicant_features"
PREFIXES = {table.name: table.prefix for table in HISTORY}

CREDIT = "amt_credit_sum"
DEBT = "amt_credit_sum_debt"
OVERDUE = "amt_credit_sum_overdue"

MAX_BROADCAST_APPLICANTS = 5_000_000


@dataclass(frozen=True)
class FeatureTable:
    """Feature rows, history categories with share columns, and each added column's source table.

    ``averaged`` maps each mean feature to its source history column.
    """

    rows: DataFrame
    shares: tuple[Category, ...]
    sources: dict[str, str]
    averaged: dict[str, str]

    @property
    def raw_names(self) -> dict[str, str]:
        """Map each share column to its unsanitized name, which contains the exact category value."""
        return {category.feature: category.raw_name for category in self.shares}


def get_history_numeric_columns(history_df: DataFrame) -> list[str]:
    return columns.columns_of_kind(history_df, columns.NUMERIC, exclude=ID_COLUMNS)


def debt_ratio_aggregates(prefix: str = "") -> dict[str, Column]:
    """Build debt ratio aggregates from the bureau amount columns, which may be prefixed."""
    return {
        "debt_credit_ratio": rollup.ratio_of_totals(prefix + DEBT, prefix + CREDIT),
        "overdue_debt_ratio": rollup.ratio_of_totals(prefix + OVERDUE, prefix + DEBT),
    }


def _table_specific_aggregates(table: HistoryTable) -> dict[str, Column]:
    """Return a history table's aggregates other than means and category shares."""
    if table == BUREAU:
        return {
            "bureau_loan_count": count("*"),
            "bureau_loan_types": count_distinct("credit_type"),
            **debt_ratio_aggregates(),
        }
    return {"prev_app_count": count("*")} if table == PREVIOUS else {}


def build_feature_table(
    applications: DataFrame,
    history: Mapping[str, DataFrame],
    share_categories: Sequence[Category] | None = None,
) -> FeatureTable:
    """Build one feature row per application, using one aggregation and one join per history table.

    Columns are selected by type. If ``share_categories`` is omitted, it is inferred in one scan of
    the history's string columns. Pass a trained model's categories to get the columns it expects.
    """
    parent_df = with_derived_features(columns.sanitize_names(applications))
    table_aggs = {table: _table_specific_aggregates(table) for table in HISTORY}
    reserved_names = [
        *parent_df.columns,
        *(name for aggs in table_aggs.values() for name in aggs),
    ]
    mean_features = {}
    for table in HISTORY:
        raw_names = {
            c: table.prefix + c
            for c in get_history_numeric_columns(history[table.name])
        }
        mean_features[table] = {
            name: column
            for column, name in make_safe_names(raw_names, reserved_names).items()
        }
        reserved_names += mean_features[table]
    if share_categories is None:
        values = category_values({name: history[name] for name in PREFIXES}, PREFIXES)
        share_categories = fit_vocabulary(values, reserved=reserved_names)
        # Only a vocabulary fitted on this same history is guaranteed to cover every loan type.
        loan_types = [
            category
            for category in share_categories
            if category[:2] == (BUREAU.name, "credit_type")
        ]
        table_aggs[BUREAU]["bureau_loan_types"] = rollup.count_present_categories(
            loan_types
        )

    rollups = {}
    for table in HISTORY:
        table_categories = [
            category
            for category in share_categories
            if category.table_name == table.name
        ]
        aggregates = [
            *rollup.mean_aggregates(mean_features[table]),
            *rollup.shares(table_categories),
            *rollup.alias_aggregates(table_aggs[table]),
        ]
        if aggregates:
            rollups[table.name] = (
                history[table.name].groupBy(APPLICANT_KEY).agg(*aggregates)
            )

    rollup_sources = {
        c: name
        for name, df in rollups.items()
        for c in df.columns
        if c != APPLICANT_KEY
    }
    features_df = columns.mark_complete(
        rollup.left_join_rollups(parent_df, list(rollups.values()), APPLICANT_KEY),
        rollup_sources,
    )
    sources = dict.fromkeys(DERIVED_FEATURES, TRAIN_TABLE) | rollup_sources
    mean_source_cols = {
        feature: column
        for mapping in mean_features.values()
        for feature, column in mapping.items()
    }
    return FeatureTable(features_df, tuple(share_categories), sources, mean_source_cols)


def prefilter_history(
    applications: DataFrame, history: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Filter the history tables to the given applicants if their IDs can be broadcast.

    Otherwise return the tables unfiltered: a shuffle join would cost more than aggregating all
    rows, because aggregation combines rows on the map side before shuffling.
    """
    if applications.count() > MAX_BROADCAST_APPLICANTS:
        return {name: history[name] for name in PREFIXES}
    ids_df = broadcast(applications.select(APPLICANT_KEY))
    return {
        name: history[name].join(ids_df, APPLICANT_KEY, "left_semi")
        for name in PREFIXES
    }


def get_applicant_ids(*application_dfs: DataFrame) -> DataFrame:
    return union_all(df.select(APPLICANT_KEY) for df in application_dfs).distinct()


def debt_profile(applicants_df: DataFrame, bureau_df: DataFrame) -> DataFrame:
    """Summarise each applicant's bureau loans: loan and type counts, totals and debt ratios."""
    total_cols = {"total_credit": CREDIT, "total_debt": DEBT, "total_overdue": OVERDUE}
    aggregates = _table_specific_aggregates(BUREAU) | {
        name: rollup.total(c) for name, c in total_cols.items()
    }
    profile_df = bureau_df.groupBy(APPLICANT_KEY).agg(
        *rollup.alias_aggregates(aggregates)
    )
    return rollup.left_join_rollups(applicants_df, [profile_df], APPLICANT_KEY).select(
        *applicants_df.columns,
        "bureau_loan_count",
        "bureau_loan_types",
        *total_cols,
        *debt_ratio_aggregates(),
    )
