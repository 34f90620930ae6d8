"""The command line: one subcommand per job."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom import queries
from creditloom.domain import (
    BUREAU,
    HISTORY_TABLES,
    INSTALLMENTS,
    TEST_TABLE,
    POS_CASH,
    SOURCE_TABLES,
    TRAIN_TABLE,
    TRAINING_TABLES,
)
from creditloom.errors import MissingColumnError, MissingInputError, TooLargeError
from creditloom.functions import sql
from creditloom.models.boosting import BoostingSettings
from creditloom.models.forest import ForestGrid
from creditloom.models.logistic import LogisticGrid
from creditloom.operators import categories, ordering
from creditloom.operators.columns import nans_to_null
from creditloom.plans import exploration, ingestion, loading, scoring, workflow
from creditloom.plans.applicant_model import ApplicantModel
from creditloom.plans.features import FEATURE_TABLE, build_feature_table
from creditloom.plans.refresh import BALANCE_TABLES, BalanceFeatures
from creditloom.session import get_session
from creditloom.sources import schemas
from creditloom.sources.streams import read_parquet_stream, read_table_stream
from creditloom.sources.tables import (
    find_sources,
    read_sources,
    read_table,
    write_table,
)
from creditloom.streaming import features as feature_streams
from creditloom.streaming import scoring as scoring_streams
from creditloom.streaming.applications import application_upsert
from creditloom.streaming.job import StreamJob
from creditloom.streaming.risk import build_applicant_risk_job

_TABLE_STREAMS = {
    "applications": (application_upsert, schemas.APPLICATION_FILES),
    "debt-profile": (
        feature_streams.bureau_debt_profile,
        schemas.SOURCE_SCHEMAS[BUREAU.name],
    ),
    "payment-means": (
        feature_streams.installment_means,
        schemas.SOURCE_SCHEMAS[INSTALLMENTS.name],
    ),
    "status-shares": (
        feature_streams.pos_status_shares,
        schemas.SOURCE_SCHEMAS[POS_CASH.name],
    ),
}
_SCORING_STREAMS = {
    "verdicts": scoring_streams.score_arriving_files,
    "rows": scoring_streams.score_arrivals,
    "daily": scoring_streams.daily_file_verdicts,
}


def _get_schemas(args: Namespace) -> Mapping[str, StructType]:
    return schemas.MINIMAL_SCHEMAS if args.any_columns else schemas.SOURCE_SCHEMAS


def _load_sources(
    spark: SparkSession, args: Namespace, names: Sequence[str]
) -> dict[str, DataFrame]:
    paths = find_sources(spark, args.input, names)
    return read_sources(spark, paths, _get_schemas(args), args.line_breaks)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the seven CSV sources into typed tables."""
    figures = loading.load_sources(
        spark, args.input, args.output, _get_schemas(args), args.line_breaks
    )
    write_table(figures, args.output, "reconciliation")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse delivered application files and quarantine their bad lines."""
    ingestion.ingest_applications(
        read_table(spark, args.input, ingestion.FILES_TABLE), args.output
    )


def preview(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a source, in the order of all its columns."""
    table = nans_to_null(_load_sources(spark, args, [args.table])[args.table])
    ordering.preview(table, list(map(sql.identifier, table.columns)), args.rows).show(
        args.rows
    )


def explore(spark: SparkSession, args: Namespace) -> None:
    """Write the exploration reports on the training applications."""
    exploration.explore(
        _load_sources(spark, args, [TRAIN_TABLE])[TRAIN_TABLE], args.output
    )


def features(spark: SparkSession, args: Namespace) -> None:
    """Write the applicant feature table."""
    tables = _load_sources(spark, args, TRAINING_TABLES)
    write_table(
        build_feature_table(tables[TRAIN_TABLE], tables).rows,
        args.output,
        FEATURE_TABLE,
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge a named delivery of balances into the stored balance features."""
    balances = _load_sources(spark, args, [table.name for table in BALANCE_TABLES])
    if not BalanceFeatures(spark, args.output).merge(balances, args.delivery):
        print(f"delivery {args.delivery} was merged before; nothing changed")


def train(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the whole training workflow."""
    settings = workflow.WorkflowSettings(
        boosting=BoostingSettings(
            max_rounds=args.max_rounds,
            max_leaves=args.max_leaves,
            min_leaf_rows=args.min_leaf_rows,
            max_bins=args.max_bins,
        ),
        min_importance=args.min_importance,
        excluded_features=tuple(args.exclude),
        logistic=LogisticGrid(tuple(args.alphas)),
        forest=ForestGrid(
            tuple(args.trees), tuple(args.depths), max_bins=args.max_bins
        ),
    )
    workflow.train_workflow(
        spark, args.input, args.output, settings, _get_schemas(args), args.line_breaks
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Give each row of a prepared matrix the saved forest's verdict."""
    scoring.score_batch(spark, args.model, args.output, args.source)


def score_folder(spark: SparkSession, args: Namespace) -> None:
    """Score a folder of CSV matrices without ids, numbering applicants from 1 in each file."""
    scoring.score_folder(spark, args.model, args.input, args.output)


def score_applicants(spark: SparkSession, args: Namespace) -> None:
    """Score raw new applications, with their history, by a saved model and its preparation."""
    tables = _load_sources(spark, args, [TEST_TABLE, *HISTORY_TABLES])
    scores = ApplicantModel.load(spark, args.model).score(tables[TEST_TABLE], tables)
    write_table(scores, args.output, "scores")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the Parquet files that land in a folder."""
    job, schema = _TABLE_STREAMS[args.table]
    _run_job(
        job(
            read_parquet_stream(spark, args.input, schema, args.files_per_batch),
            args.output,
        ),
        args,
    )


def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score the CSV matrices that land in a folder."""
    landing = scoring_streams.Landing(spark, args.input, args.files_per_batch)
    _run_job(_SCORING_STREAMS[args.keep](landing, args.model, args.output), args)


def stream_risk(spark: SparkSession, args: Namespace) -> None:
    """Keep new applicants' scores current as Parquet files land in the five history tables."""
    tables = _load_sources(spark, args, [TEST_TABLE, *HISTORY_TABLES])
    history = {
        name: read_table_stream(
            spark, args.input, name, tables[name].schema, args.files_per_batch
        )
        for name in HISTORY_TABLES
    }
    model = ApplicantModel.load(spark, args.model)
    _run_job(
        build_applicant_risk_job(tables[TEST_TABLE], history, model, args.output), args
    )


def _run_job(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.run_once()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query and show or write its result."""
    result = queries.discover_queries()[args.name](spark, args.input)
    if args.output:
        write_table(result, args.output, args.name)
    else:
        result.show(50)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("creditloom", description="Credit-risk jobs on Spark.")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> ArgumentParser:
        own = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        own.set_defaults(run=run)
        for name in positionals:
            own.add_argument(name)
        return own

    def reading_sources(run: Callable, *positionals: str) -> ArgumentParser:
        own = command(run, *positionals)
        own.add_argument(
            "--any-columns",
            action="store_true",
            help="require only the columns that formulas name, and take up all others by type",
        )
        own.add_argument(
            "--split-files",
            dest="line_breaks",
            action="store_false",
            help="promise that no CSV field holds a line break, which saves a scan",
        )
        own.add_argument(
            "--max-categories",
            type=int,
            help=f"how many category values may become columns ({categories.MAX_CATEGORIES:,})",
        )
        return own

    def streaming(own: ArgumentParser) -> ArgumentParser:
        own.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
        own.add_argument("--files-per-batch", type=int)
        return own

    reading_sources(load, "input", "output")
    command(ingest, "input", "output")
    first_rows = reading_sources(preview, "input")
    first_rows.add_argument("table", choices=SOURCE_TABLES)
    first_rows.add_argument("--rows", type=int, default=5)
    reading_sources(explore, "input", "output")
    reading_sources(features, "input", "output")
    reading_sources(refresh, "input", "output", "delivery")

    defaults = workflow.WorkflowSettings()
    training = reading_sources(train, "input", "output")
    training.add_argument(
        "--max-rounds", type=int, default=defaults.boosting.max_rounds
    )
    training.add_argument(
        "--max-leaves", type=int, help="cut boosted trees to their best leaves"
    )
    training.add_argument(
        "--min-leaf-rows", type=int, default=defaults.boosting.min_leaf_rows
    )
    training.add_argument("--max-bins", type=int, default=defaults.forest.max_bins)
    training.add_argument("--min-importance", type=int, default=defaults.min_importance)
    training.add_argument("--exclude", nargs="+", default=(), metavar="FEATURE")
    training.add_argument(
        "--alphas", nargs="+", type=float, default=defaults.logistic.alphas
    )
    training.add_argument("--trees", nargs="+", type=int, default=defaults.forest.sizes)
    training.add_argument(
        "--depths", nargs="+", type=int, default=defaults.forest.depths
    )

    command(score, "model", "output").add_argument(
        "--source", help="a CSV or Parquet matrix"
    )
    command(score_folder, "model", "input", "output")
    reading_sources(score_applicants, "model", "input", "output")
    streaming(command(stream, "input", "output")).add_argument(
        "table", choices=_TABLE_STREAMS
    )
    streaming(command(stream_scores, "model", "input", "output")).add_argument(
        "--keep",
        choices=_SCORING_STREAMS,
        default="verdicts",
        help="verdicts by file and number, scores by row_id and upload_id, or daily totals",
    )
    streaming(reading_sources(stream_risk, "model", "input", "output"))

    ready_made = command(query, "input")
    ready_made.add_argument("name", choices=queries.discover_queries(), metavar="name")
    ready_made.add_argument("--output", help="a folder to write the result to")
    ready_made.formatter_class = RawDescriptionHelpFormatter
    ready_made.epilog = "\n".join(
        f"{name}: {q.__doc__}" for name, q in queries.discover_queries().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    spark = get_session()
    if getattr(args, "max_categories", None):
        spark.conf.set(categories.MAX_CATEGORIES_SETTING, args.max_categories)
    try:
        args.run(spark, args)
    except (MissingInputError, MissingColumnError, TooLargeError) as error:
        parser.exit(1, f"creditloom: {error}\n")
