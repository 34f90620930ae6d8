"""Batch scoring of uploaded, already preprocessed feature matrices with saved models."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
    try_divide,
    when,
)

from creditloom.domain import APPLICANT_KEY, ROW_ID, UPLOAD_ID
from creditloom.errors import MissingInputError
from creditloom.functions import scalar, sql
from creditloom.models import store
from creditloom.models.calibration import CalibratedModel
from creditloom.models.matrix import FEATURES_COLUMN, assemble
from creditloom.operators import selection
from creditloom.operators.columns import (
    nans_to_null,
    project,
    require_columns,
    replace_columns,
)
from creditloom.operators.ordering import number_rows
from creditloom.operators.reshape import aggregate_over_grid
from creditloom.plans.training import FINAL_FEATURES, SELECTED_FEATURES
from creditloom.runtime import materialize, run_concurrently
from creditloom.sources import folders
from creditloom.sources.csv_files import SURPLUS
from creditloom.sources.csv_records import (
    ABSENT,
    FILE_NAME,
    FILE_NO,
    RECORD_NO,
    read_csv_records,
)
from creditloom.sources.tables import find_sources, write_table, write_tables

UPLOADS_TABLE = "scoring_uploads"
PREDICTIONS_TABLE = "verdicts"
QUARANTINE_TABLE = "quarantine"

DEFAULT_THRESHOLD = 0.5

STATUS_SCORED = "scored"


def load_saved_forest(spark: SparkSession, model_dir: str) -> CalibratedModel:
    return store.load_forest(spark, model_dir, store.load_features(spark, model_dir))


def score_batch(
    spark: SparkSession, model_dir: str, output_dir: str, source: str | None = None
) -> DataFrame:
    """Score the valid rows of a feature matrix and quarantine the rest.

    ``source`` is a CSV or Parquet path and defaults to the uploads table in ``model_dir``.
    Applicants are numbered within each upload, including invalid rows. Rows read from CSV also
    include their source file name.
    """
    features = store.load_features(spark, model_dir)
    source = source or find_sources(spark, model_dir, [UPLOADS_TABLE])[UPLOADS_TABLE]
    uploads = read_uploads(spark, source, features)
    forest = store.load_forest(spark, model_dir, features)
    id_columns = [
        name for name in (ROW_ID, UPLOAD_ID, FILE_NAME) if name in uploads.columns
    ]
    # Materialize to avoid scoring twice: number_rows samples its input before sorting.
    scored_df = materialize(
        score_with_forest(uploads, forest, [*id_columns, "_place"]), "scores"
    )
    numbered_df = number_rows(scored_df, [UPLOAD_ID], ["_place"], "applicant_no")
    id_columns.append("applicant_no")
    verdict = scalar.verdict("predicted").alias("verdict")
    outputs = {
        PREDICTIONS_TABLE: numbered_df.where("usable").select(
            *id_columns, "probability", "predicted", verdict
        ),
        QUARANTINE_TABLE: numbered_df.where("NOT usable").select(
            *id_columns, "missing_features"
        ),
    }
    return write_tables(outputs, output_dir)[PREDICTIONS_TABLE]


def read_uploads(spark: SparkSession, path: str, features: Sequence[str]) -> DataFrame:
    """Read a CSV or Parquet feature matrix, adding ``_place`` as the sort key within an upload.

    If ``upload_id`` is missing, each CSV file or the whole Parquet table counts as one upload. A
    missing ``row_id`` falls back to the applicant ID, then to a monotonically increasing ID.
    A feature missing from every file is an error.
    """
    if not folders.exists(spark, path):
        raise MissingInputError(f"no matrix to score at {path}")
    if any(
        name.lower().endswith(".csv")
        for name in (path, *folders.list_names(spark, path))
    ):
        return _read_csv_uploads(spark, path, features)
    df = spark.read.parquet(path)
    default_ids = {
        ROW_ID: (
            col(APPLICANT_KEY)
            if APPLICANT_KEY in df.columns
            else monotonically_increasing_id()
        ),
        UPLOAD_ID: lit(1).cast("bigint"),
    }
    df = df.withColumns(
        {c: value for c, value in default_ids.items() if c not in df.columns}
    )
    return df.withColumn("_place", col(ROW_ID))


def _read_csv_uploads(
    spark: SparkSession, path: str, features: Sequence[str]
) -> DataFrame:
    id_types = dict.fromkeys([ROW_ID, UPLOAD_ID, APPLICANT_KEY], "bigint")
    records = _nullify_shifted_features(
        read_csv_records(spark, path, _matrix_types(features, id_types)), features
    )
    missing_column_sets = [
        set(missing) for [missing] in records.select(ABSENT).distinct().collect()
    ]
    require_columns(
        set(features) - set.intersection(*missing_column_sets or [set()]),
        features,
        path,
    )
    fallback_row_id = shiftleft(col(FILE_NO) - 1, 40) + col(RECORD_NO)
    return records.withColumns(
        {
            "_place": struct(ROW_ID, FILE_NO, RECORD_NO),
            ROW_ID: coalesce(ROW_ID, APPLICANT_KEY, fallback_row_id),
            UPLOAD_ID: coalesce(UPLOAD_ID, FILE_NO),
        }
    )


def _matrix_types(
    features: Sequence[str], extra_columns: Mapping[str, str] | None
) -> dict[str, str]:
    return {**(extra_columns or {}), **dict.fromkeys(features, "double")}


def _nullify_shifted_features(records: DataFrame, features: Sequence[str]) -> DataFrame:
    """Set all features to null in CSV records with extra fields, as values may be misaligned."""
    return replace_columns(
        records, {c: f"IF({SURPLUS}, NULL, {sql.identifier(c)})" for c in features}
    )


def score_files(
    spark: SparkSession,
    forest: CalibratedModel,
    input_dir: str,
    paths: Sequence[str] | None = None,
    extra_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Score the CSV files in ``input_dir``, or only ``paths``, keyed by file and record number.

    ``status`` is the first match of ``absent_feature`` (missing from the header), ``malformed``
    (more fields than the header), ``missing_value`` (a feature is not a finite number) and
    ``scored``. ``extra_columns`` maps passthrough column names to their types.
    """
    required_features = expr(sql.array(map(sql.string, forest.features), "STRING"))
    status = (
        when(arrays_overlap(ABSENT, required_features), "absent_feature")
        .when(col(SURPLUS), "malformed")
        .when(~col("usable"), "missing_value")
        .otherwise(STATUS_SCORED)
    )

    def score_records(records: DataFrame, position_columns: Sequence[str]) -> DataFrame:
        keep = [*position_columns, FILE_NAME, ABSENT, SURPLUS, *(extra_columns or ())]
        scored_df = score_with_forest(
            _nullify_shifted_features(records, forest.features), forest, keep
        )
        return scored_df.withColumn("status", status).drop(ABSENT)

    return read_csv_records(
        spark,
        input_dir,
        _matrix_types(forest.features, extra_columns),
        paths,
        score_records,
    ).select(
        FILE_NAME,
        col(RECORD_NO).alias("applicant_no"),
        *(extra_columns or ()),
        "status",
        "missing_features",
        "probability",
        "predicted",
        when(col("usable"), scalar.verdict("predicted")).alias("verdict"),
    )


def split_scored_and_quarantined(records: DataFrame) -> dict[str, DataFrame]:
    """Split the output of :func:`score_files` into scored and quarantined records."""
    is_scored = col("status") == STATUS_SCORED
    return {
        PREDICTIONS_TABLE: records.where(is_scored).drop("status", "missing_features"),
        QUARANTINE_TABLE: records.where(~is_scored).drop(
            "probability", "predicted", "verdict"
        ),
    }


def score_folder(
    spark: SparkSession, model_dir: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Score CSV files, overwrite the predictions and quarantine tables, and return their union."""
    records = materialize(
        score_files(spark, load_saved_forest(spark, model_dir), input_dir), "scores"
    )
    predictions, quarantine = write_tables(
        split_scored_and_quarantined(records), output_dir
    ).values()
    combined_df = predictions.withColumn("status", lit(STATUS_SCORED)).unionByName(
        quarantine, True
    )
    return combined_df.select(records.drop("missing_features").columns)


def _is_usable() -> Column:
    """Check that no feature is NaN or null; a null makes an unmatched ``array_contains`` null."""
    return array_contains(FEATURES_COLUMN, float("nan")).eqNullSafe(False)


def usable_rows(uploads: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the feature array and return the rows with no missing values."""
    return assemble(uploads, features).where(_is_usable())


def score_with_forest(
    uploads: DataFrame, forest: CalibratedModel, keep: Sequence[str]
) -> DataFrame:
    """Return every row with a ``usable`` flag and either its score or its ``missing_features``."""
    feature_names = expr(sql.array(map(sql.string, forest.features), "STRING"))
    missing_features = F.filter(
        feature_names, lambda _, i: scalar.nan_to_null(get(FEATURES_COLUMN, i)).isNull()
    )
    scored_df = assemble(uploads, forest.features).select(
        *keep,
        _is_usable().alias("usable"),
        when(~_is_usable(), missing_features).alias("missing_features"),
        when(_is_usable(), forest.probability()).alias("probability"),
    )
    return scored_df.withColumn(
        "predicted", scalar.predict_label("probability", DEFAULT_THRESHOLD)
    )


def score_with_logistic(valid_df: DataFrame, logistic: CalibratedModel) -> DataFrame:
    """Return the calibrated probability and the class predicted by the uncalibrated mean margin."""
    scored_df = valid_df.select(
        ROW_ID,
        logistic.mean_score().alias("margin"),
        logistic.probability().alias("probability"),
    )
    return scored_df.withColumn("predicted", scalar.predict_label("margin", 0.0))


def model_agreement(
    valid_df: DataFrame, forest: CalibratedModel, logistic: CalibratedModel
) -> DataFrame:
    """Return row counts and mean probabilities for all four pairs of the models' predictions."""
    scored_df = valid_df.select(
        forest.probability().alias("forest"),
        logistic.probability().alias("logistic"),
        scalar.predict_label(logistic.mean_score(), 0.0).alias("logistic_label"),
    ).withColumn("forest_label", scalar.predict_label("forest", DEFAULT_THRESHOLD))
    all_pairs = valid_df.sparkSession.range(4, numPartitions=1).selectExpr(
        "INT(id DIV 2) AS forest_label", "INT(id % 2) AS logistic_label"
    )
    means = [
        avg(model).alias(f"mean_{model}_probability")
        for model in ("forest", "logistic")
    ]
    pair_stats = aggregate_over_grid(
        all_pairs, scored_df, count("*").alias("row_count"), *means
    )
    share = try_divide("row_count", F.sum("row_count").over(Window.partitionBy()))
    return pair_stats.select(
        *pair_stats.columns[:3], share.alias("share"), *pair_stats.columns[3:]
    )


def validate_uploads(uploads: DataFrame, features: Sequence[str]) -> DataFrame:
    """Report the valid row count, missing value count and entirely missing features per upload."""
    require_columns(uploads.columns, features, "the matrix")
    null_checks = {feature: f"{sql.number(feature)} IS NULL" for feature in features}
    name_exprs = [
        f"IF(every({is_null}), {sql.string(feature)}, NULL)"
        for feature, is_null in null_checks.items()
    ]
    absent_features = array_join(expr(sql.array(name_exprs, "STRING")), ",")
    missing_cells = expr(
        sql.total([f"INT({is_null})" for is_null in null_checks.values()])
    )
    summary = (
        uploads.withColumn("_missing_cells", missing_cells)
        .groupBy(UPLOAD_ID)
        .agg(
            count("*").alias("row_count"),
            count_if(col("_missing_cells") == 0).alias("usable_rows"),
            F.sum("_missing_cells").alias("missing_cells"),
            absent_features.alias("absent_features"),
        )
    )
    valid_count = col("usable_rows")
    status = when(valid_count == col("row_count"), "complete").when(
        valid_count == 0, "unusable"
    )
    return summary.withColumn("status", status.otherwise("has_gaps"))


def select_features(
    uploads: DataFrame,
    trees: DataFrame,
    output_dir: str,
    min_importance: int = selection.MIN_IMPORTANCE,
    excluded: Collection[str] = (),
) -> DataFrame:
    """Select features by tree split count, then write the reduced matrix and both feature lists."""
    spark = uploads.sparkSession
    selected_features = selection.select_important_features(
        selection.count_feature_splits(trees), min_importance
    )
    final_features = selection.exclude_features(selected_features, excluded)
    require_columns(uploads.columns, final_features, "the matrix to narrow")
    projected_df = nans_to_null(project(uploads, [ROW_ID, *final_features]))
    written_df, _, _ = run_concurrently(
        spark,
        lambda: write_table(projected_df, output_dir, "narrowed_matrix"),
        lambda: store.save_features(
            spark, selected_features, output_dir, SELECTED_FEATURES
        ),
        lambda: store.save_features(spark, final_features, output_dir, FINAL_FEATURES),
    )
    return written_df
