"""Incremental upserts of monthly balance batches into stored applicant features.

The table stores the sum and count for each mean. Both are additive, so a merge only needs the
incoming batch and the existing rows for its applicants.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide, when

from creditloom.domain import CREDIT_CARD, APPLICANT_KEY, POS_CASH
from creditloom.functions import sql
from creditloom.operators import rollup
from creditloom.operators.columns import fill_zero
from creditloom.plans.features import get_history_numeric_columns
from creditloom.sources.keyed_table import KeyedTable

BALANCE_TABLES = (POS_CASH, CREDIT_CARD)

_SUM, _COUNT = "_sum_", "_count_"
_FIRST_DELIVERY = "_first_delivery"
_LAST_DELIVERY = "_last_delivery"


class BalanceFeatures:
    """Stored row counts and column means of both balance tables, one row per applicant."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, [APPLICANT_KEY])

    def merge(self, balances: Mapping[str, DataFrame], batch_id: str) -> bool:
        """Add the rows of a named delivery. A name that was merged before changes nothing."""
        pos_totals, card_totals = (
            _aggregate_balances(balances[table.name], table.prefix)
            for table in BALANCE_TABLES
        )
        totals = pos_totals.join(card_totals, APPLICANT_KEY, "full")
        agg_columns = totals.columns[1:]
        totals = fill_zero(totals, agg_columns).withColumn(
            _FIRST_DELIVERY, lit(None).cast("string")
        )
        if self._table.exists():
            stored_df = self._table.read(among=totals.select(APPLICANT_KEY)).select(
                totals.columns
            )
            totals = (
                totals.union(stored_df)
                .groupBy(APPLICANT_KEY)
                .agg(
                    *[F.sum(name).alias(name) for name in agg_columns],
                    F.max(_FIRST_DELIVERY).alias(_FIRST_DELIVERY),
                )
            )
        means = {
            feature: coalesce(try_divide(_SUM + feature, _COUNT + feature), lit(0.0))
            for feature in (
                name.removeprefix(_SUM) for name in agg_columns if name.startswith(_SUM)
            )
        }
        audit_columns = {
            _FIRST_DELIVERY: coalesce(_FIRST_DELIVERY, lit(batch_id)),
            _LAST_DELIVERY: lit(batch_id),
        }
        return self._table.upsert(totals.withColumns(means | audit_columns), batch_id)

    def read(self) -> DataFrame:
        """Return the features, with the latest batch's effect on each row as ``merge_action``."""
        stored_df = self._table.read()
        latest_batch_id = self._table.latest_batch()
        action = (
            when(col(_FIRST_DELIVERY) == latest_batch_id, "inserted")
            .when(col(_LAST_DELIVERY) == latest_batch_id, "updated")
            .otherwise("unchanged")
        )
        features = [
            name
            for name in stored_df.columns
            if name != APPLICANT_KEY and not name.startswith("_")
        ]
        return stored_df.select(APPLICANT_KEY, action.alias("merge_action"), *features)


def _aggregate_balances(balances: DataFrame, prefix: str) -> DataFrame:
    aggregates = {f"{prefix}rows": count("*")}
    for column in get_history_numeric_columns(balances):
        aggregates[_SUM + prefix + column] = rollup.total(column)
        aggregates[_COUNT + prefix + column] = expr(f"count({sql.number(column)})")
    return balances.groupBy(APPLICANT_KEY).agg(*rollup.alias_aggregates(aggregates))
