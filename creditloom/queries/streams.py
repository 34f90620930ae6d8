"""Queries that run the streaming jobs until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.domain import (
    BUREAU,
    HISTORY_TABLES,
    INSTALLMENTS,
    TEST_TABLE,
    POS_CASH,
    SOURCE_TABLES,
    TRAIN_TABLE,
    HistoryTable,
)
from creditloom.plans.applicant_model import ApplicantModel
from creditloom.plans.ingestion import FILES_TABLE
from creditloom.plans.scoring import UPLOADS_TABLE, load_saved_forest
from creditloom.runtime import new_scratch_path
from creditloom.sources.schemas import APPLICATION_FILES, SOURCE_SCHEMAS
from creditloom.sources.streams import read_table_stream
from creditloom.sources.tables import read_table, read_tables
from creditloom.streaming import applications, features, risk, scoring


def _read_history_stream(
    spark: SparkSession, data_dir: str, table: HistoryTable
) -> DataFrame:
    return read_table_stream(spark, data_dir, table.name, SOURCE_SCHEMAS[table.name])


def stream_installment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each applicant's payment features as payments arrive."""
    payments = _read_history_stream(spark, data_dir, INSTALLMENTS)
    return features.installment_means(
        payments, new_scratch_path(spark, "payment-means")
    ).catch_up()


def stream_bureau_debt_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each applicant's loan counts and debt ratios as bureau reports arrive."""
    reports = _read_history_stream(spark, data_dir, BUREAU)
    return features.bureau_debt_profile(
        reports, new_scratch_path(spark, "debt-profile")
    ).catch_up()


def stream_pos_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each applicant's loan status proportions as monthly balances arrive."""
    balances = _read_history_stream(spark, data_dir, POS_CASH)
    return features.pos_status_shares(
        balances, new_scratch_path(spark, "status-shares")
    ).catch_up()


def stream_application_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each applicant's most recently exported record as files arrive."""
    files = read_table_stream(spark, data_dir, FILES_TABLE, APPLICATION_FILES)
    job = applications.application_upsert(files, new_scratch_path(spark, "applicants"))
    return job.catch_up().drop("exported_at")


def stream_daily_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily counts of scored, invalid and flagged applicants as uploads arrive."""
    uploads = read_table_stream(
        spark,
        data_dir,
        UPLOADS_TABLE,
        read_table(spark, data_dir, UPLOADS_TABLE).schema,
    )
    return scoring.daily_verdicts(
        uploads, data_dir, new_scratch_path(spark, "daily-verdicts")
    ).catch_up()


def stream_applicant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each new applicant's default probability as records arrive in any history table."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    output_dir = new_scratch_path(spark, "risk")
    forest = load_saved_forest(spark, data_dir)
    ApplicantModel.around(forest, tables[TRAIN_TABLE], tables).save(
        spark, f"{output_dir}/model"
    )
    model = ApplicantModel.load(spark, f"{output_dir}/model")
    history_streams = {
        t: read_table_stream(spark, data_dir, t, tables[t].schema)
        for t in HISTORY_TABLES
    }
    return risk.build_applicant_risk_job(
        tables[TEST_TABLE], history_streams, model, output_dir
    ).catch_up()
