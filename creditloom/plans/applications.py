"""Clean applications and derive the features that do not depend on history tables."""

from pyspark.sql import DataFrame

from creditloom.domain import EMPLOYMENT_SENTINEL, APPLICANT_KEY, LABEL, SENTINEL_FLAG
from creditloom.functions import scalar
from creditloom.operators import columns

# Maps each ratio to (numerator, denominator). Despite the names, none is multiplied by 100.
RATIOS = {
    "credit_income_percent": ("amt_credit", "amt_income_total"),
    "annuity_income_percent": ("amt_annuity", "amt_income_total"),
    "credit_term": ("amt_credit", "amt_annuity"),
    "days_employed_percent": ("days_employed", "days_birth"),
}
INCOME_FLAG = "income_gt_credit_flag"
DERIVED_FEATURES = (SENTINEL_FLAG, INCOME_FLAG, *RATIOS)

YEAR_COLUMNS = {"age_years": "days_birth", "years_employed": "days_employed"}


def get_numeric_columns(applications: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the key and the label."""
    return columns.columns_of_kind(
        applications, columns.NUMERIC, exclude=(APPLICANT_KEY, LABEL)
    )


def without_sentinel(applications: DataFrame) -> DataFrame:
    return columns.sentinel_to_null(applications, "days_employed", EMPLOYMENT_SENTINEL)


def replace_sentinel_with_flag(applications: DataFrame) -> DataFrame:
    """Replace the sentinel value in ``days_employed`` with null and flag the affected rows."""
    return without_sentinel(
        columns.add_sentinel_flag(
            applications, "days_employed", EMPLOYMENT_SENTINEL, SENTINEL_FLAG
        )
    )


def with_derived_features(applications: DataFrame) -> DataFrame:
    flagged_df = replace_sentinel_with_flag(applications).withColumn(
        INCOME_FLAG, scalar.exceeds("amt_income_total", "amt_credit")
    )
    return columns.add_ratio_features(flagged_df, RATIOS)


def with_years(applications: DataFrame) -> DataFrame:
    """Add age and employment tenure in years for reporting. Models use the day-based columns."""
    return applications.withColumns(
        {name: scalar.days_to_years(c) for name, c in YEAR_COLUMNS.items()}
    )
