"""The command line: one subcommand per job, for a scheduler to call."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.deployment import Deployment
from tallyhouse.erasure import CustomerEraser
from tallyhouse.features.catalog import CATALOG, FRESH_HOURLY_STATS
from tallyhouse.features.store import PUSH_MODES, FeatureStore
from tallyhouse.functions.times import parse_instant
from tallyhouse.ingest.lake import SourceReader, create_parquet_reader
from tallyhouse.ingest.publishing import StagingCatalog
from tallyhouse.plans.registry import discover_queries
from tallyhouse.quality.reconciliation import diff_tables
from tallyhouse.session import build_session, get_submitted_settings
from tallyhouse.sources.database import DEFAULT_READERS, read_changes
from tallyhouse.sources.files import write_parquet
from tallyhouse.sources.schemas import (
    DRIVER_PUSHES,
    DRIVER_STATS,
    FRAUD_LABELS,
    OPERATIONAL_TABLES,
    TRANSACTIONS,
    get_operational_table,
)
from tallyhouse.sources.scratch import temporary_pins
from tallyhouse.sources.table import Table
from tallyhouse.streaming.behaviour import CustomerSessions, VelocityAlerts
from tallyhouse.streaming.features import push_features
from tallyhouse.streaming.labelling import LabelledTransactions, score_transactions
from tallyhouse.streaming.loading import HourlySpend, stage_transactions, upsert_fact
from tallyhouse.streaming.runner import StreamRun, read_stream
from tallyhouse.warehouse.deletions import apply_deletions

MAX_DISPLAY_ROWS = 100
STREAMING_OUTPUTS = {
    "hourly-spend": HourlySpend,
    "alerts": VelocityAlerts,
    "sessions": CustomerSessions,
}

# A command returns the rows to show, if it has any.
Command = Callable[[SparkSession, Namespace], DataFrame | None]


def extract(spark: SparkSession, options: Namespace) -> None:
    """Land one table's changes in the raw zone and move its cursor."""
    lake = Deployment(spark, options.root).lake
    print(
        lake.extract(
            options.table,
            _create_source_reader(spark, options),
            options.run_date,
            options.since,
        )
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Stage one table's raw files of one run date."""
    print(
        Deployment(spark, options.root).lake.load_day(options.table, options.run_date)
    )


def ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """The hourly cycle: land all five tables, then stage them."""
    lake = Deployment(spark, options.root).lake
    if options.no_extract:
        return lake.ingest(None, options.run_date, extract=False)
    return lake.ingest(_create_source_reader(spark, options), options.run_date)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Append the newly staged rows, or those landed on one run date, to tables in a catalog."""
    catalog = StagingCatalog(
        Deployment(spark, options.root).lake, options.namespace, options.format
    )
    if options.run_date is None:
        catalog.load_staged()
    else:
        for table in OPERATIONAL_TABLES:
            catalog.load_day(table.name, options.run_date)


def labels(spark: SparkSession, options: Namespace) -> None:
    """The daily cycle: append the new records of the label CSV files."""
    print(
        f"{Deployment(spark, options.root).ingest_labels(options.files).count()} labels appended"
    )


def build(spark: SparkSession, options: Namespace) -> None:
    """Create or update the star schema from the stage tables."""
    Deployment(spark, options.root).build(options.loaded_at, options.full_refresh)


def repair(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fill in fact keys whose master records arrived late."""
    return (
        Deployment(spark, options.root)
        .warehouse()
        .repair_late_keys()
        .groupBy("column_name")
        .count()
    )


def delete(spark: SparkSession, options: Namespace) -> None:
    """Carry deletions in the operational database through to the stage tables and the warehouse."""
    deployment = Deployment(spark, options.root)
    apply_deletions(
        deployment.lake, deployment.warehouse(), spark.read.parquet(options.markers)
    )


def erase(spark: SparkSession, options: Namespace) -> DataFrame:
    """Erase customers' personal data, and print the replaced folders that still hold it."""
    erasure = CustomerEraser(Deployment(spark, options.root))
    report = erasure.erase(options.customers or spark.read.parquet(options.requests))
    if folders := erasure.folders_to_expire():
        print(
            "The erasure is complete only once these folders are deleted:",
            *folders,
            sep="\n",
        )
    return report


def reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the records in which an operational table and its stage table differ."""
    table = get_operational_table(options.table)
    lake = Deployment(spark, options.root).lake
    states = (
        table.conform(_create_source_reader(spark, options)(table.name, None)),
        lake.stage(table.name).read(),
    )
    return diff_tables(
        *(table.current(rows.select(*table.columns)) for rows in states), *table.version
    )


def measures(spark: SparkSession, options: Namespace) -> DataFrame:
    """Bring the behavioural measures up to date."""
    return Deployment(spark, options.root).update_measures().groupBy("outcome").count()


def history(spark: SparkSession, options: Namespace) -> None:
    """Bring the type-2 histories of the entity dimensions up to date."""
    Deployment(spark, options.root).update_histories()


def score(spark: SparkSession, options: Namespace) -> None:
    """Retrain the fraud and anomaly models, and score every transaction."""
    Deployment(spark, options.root).score(options.cutoff)


def check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the warehouse's column tests."""
    return Deployment(spark, options.root).test()


def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest, build and check in one job."""
    deployment = Deployment(spark, options.root)
    return deployment.refresh(
        _create_source_reader(spark, options), options.run_date, options.loaded_at
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge small files, and print the folders that a retention policy may expire."""
    print(*Deployment(spark, options.root).compact(), sep="\n")


def materialize(spark: SparkSession, options: Namespace) -> None:
    """Bring the latest-value tables of some feature views up to an end time."""
    views = [view for view in CATALOG.stored_views() if view.name in options.views]
    _create_feature_store(spark, options).materialize_views(views, options.end)


def features(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add features to a Parquet table of requests, as of each request's time or as served now."""
    store = _create_feature_store(spark, options)
    requests = spark.read.parquet(options.requests)
    if not options.online:
        return store.historical_features(requests, options.service or options.features)
    if options.service:
        return store.serve(requests, options.service)
    return store.online_features(requests, options.features)


def push(spark: SparkSession, options: Namespace) -> None:
    """Send a Parquet table of fresh feature rows to the online store, the history or both."""
    store = Deployment(spark, options.root).feature_store()
    store.push_rows(options.source, spark.read.parquet(options.rows), options.to)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current with the files of transactions, or of pushes, that arrive in a folder."""
    deployment = Deployment(spark, options.root)
    folder = f"{options.root}/streams/{options.job}"
    arrivals = read_stream(
        spark, DRIVER_PUSHES if options.job == "pushes" else TRANSACTIONS, options.input
    )
    progress = StreamRun(f"{folder}/_checkpoint", options.interval)
    if options.job == "stage":
        running = stage_transactions(arrivals, deployment.lake, progress)
    elif options.job == "fact":
        running = upsert_fact(arrivals, deployment.warehouse(), progress)
    elif options.job == "scores":
        model = deployment.scoring.stream_model.load()
        running = score_transactions(
            arrivals, model, Table(spark, f"{folder}/scores"), progress
        )
    elif options.job == "labelled":
        if options.labels is None:
            raise ValueError("the labelled job needs --labels")
        verdicts = read_stream(spark, FRAUD_LABELS, options.labels)
        running = LabelledTransactions(spark, folder).start(
            arrivals, verdicts, progress
        )
    elif options.job == "pushes":
        running = push_features(
            arrivals, deployment.feature_store(), FRESH_HOURLY_STATS, progress
        )
    else:
        running = STREAMING_OUTPUTS[options.job](spark, folder).start(
            arrivals, progress
        )
    running.awaitTermination()


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL query over the staging views, dimensions and fact."""
    Deployment(spark, options.root).create_views()
    return spark.sql(options.statement)


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query over a folder of source tables."""
    return discover_queries()[options.name](spark, options.data_dir)


def _create_source_reader(spark: SparkSession, options: Namespace) -> SourceReader:
    def from_database(table: str, cursor: datetime | None) -> DataFrame:
        stored_as = dict(options.stored_as).get(table)
        return read_changes(
            spark, options.jdbc_url, table, cursor, options.readers, stored_as
        )

    return (
        from_database
        if options.jdbc_url
        else create_parquet_reader(spark, options.data_dir)
    )


def _create_feature_store(spark: SparkSession, options: Namespace) -> FeatureStore:
    deployment = Deployment(spark, options.root)
    if options.data_dir:
        return deployment.feature_store(
            driver_stats=DRIVER_STATS.read(spark, options.data_dir)
        )
    return deployment.feature_store()


def _add_source_arguments(
    parser: ArgumentParser, optional_extraction: bool = False
) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data-dir", help="folder of <table>.parquet source tables")
    source.add_argument(
        "--jdbc-url", help="source database; credentials come from the environment"
    )
    if optional_extraction:
        source.add_argument(
            "--no-extract", action="store_true", help="only stage what has landed"
        )
    parser.add_argument(
        "--readers", type=int, default=DEFAULT_READERS, help="connections per table"
    )
    parser.add_argument(
        "--stored-as",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="a table's name in the database, if it differs",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.set_defaults(output=None, strict=False)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    now = datetime.now(UTC)
    loading = (
        extract,
        load,
        ingest,
        labels,
        build,
        repair,
        history,
        measures,
        score,
        check,
        refresh,
    )
    upkeep = (delete, erase, reconcile, publish, compact)
    deployed = (*loading, *upkeep, materialize, features, push, stream, sql)
    parsers: dict[Command, ArgumentParser] = {}
    for command in (*deployed, query):
        parsers[command] = subcommands.add_parser(
            command.__name__, help=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    def option(commands: Sequence[Command], flag: str, **settings) -> None:
        for command in commands:
            parsers[command].add_argument(flag, **settings)

    option(deployed, "--root", required=True, help="folder that holds the deployment")
    table_names = [table.name for table in OPERATIONAL_TABLES]
    option([extract, load, reconcile], "--table", required=True, choices=table_names)
    option(
        [extract, load, ingest, refresh],
        "--run-date",
        type=date.fromisoformat,
        default=now.date(),
    )
    option(
        [extract],
        "--since",
        type=parse_instant,
        help="start here instead of at the stored cursor",
    )
    for command in (extract, ingest, refresh, reconcile):
        _add_source_arguments(parsers[command], optional_extraction=command is ingest)
    option(
        [publish], "--namespace", required=True, help="a database, or catalog.database"
    )
    option(
        [publish],
        "--format",
        default="parquet",
        help="the Spark data source of the tables",
    )
    option(
        [publish],
        "--run-date",
        type=date.fromisoformat,
        help="load this date's raw files instead",
    )
    option(
        [delete], "--markers", required=True, help="Parquet table of deletion markers"
    )
    erased = parsers[erase].add_mutually_exclusive_group(required=True)
    erased.add_argument("--customers", nargs="+", type=int, metavar="ID")
    erased.add_argument("--requests", help="Parquet table with a customer_id column")
    option([labels], "--files", required=True, help="a CSV file, or a folder of them")

    option([build, refresh], "--loaded-at", type=parse_instant, default=now)
    option(
        [build],
        "--full-refresh",
        action="store_true",
        help="rebuild instead of updating",
    )
    option(
        [score],
        "--cutoff",
        type=parse_instant,
        default=now,
        help="train on what was known before this",
    )
    option(
        [check, refresh],
        "--strict",
        action="store_true",
        help="exit with 1 if a column test fails",
    )

    view_names = [view.name for view in CATALOG.stored_views()]
    option([materialize], "--views", nargs="+", required=True, choices=view_names)
    option([materialize], "--end", type=parse_instant, default=now)
    option(
        [materialize, features],
        "--data-dir",
        help=f"folder that holds {DRIVER_STATS.name}.parquet",
    )
    option(
        [features],
        "--requests",
        required=True,
        help="Parquet table of keys, times and values",
    )
    option(
        [features],
        "--online",
        action="store_true",
        help="serve from the latest-value tables",
    )
    wanted = parsers[features].add_mutually_exclusive_group(required=True)
    wanted.add_argument("--service")
    wanted.add_argument("--features", nargs="+", metavar="VIEW:FEATURE")

    option(
        [push],
        "--source",
        default=FRESH_HOURLY_STATS.push_source,
        help="name of the push source",
    )
    option([push], "--rows", required=True, help="Parquet table of the rows to push")
    option([push], "--to", required=True, choices=PUSH_MODES)

    option(
        [stream],
        "job",
        choices=["stage", "fact", "scores", "labelled", "pushes", *STREAMING_OUTPUTS],
    )
    option(
        [stream],
        "--input",
        required=True,
        help="folder in which the Parquet files arrive",
    )
    option(
        [stream],
        "--labels",
        help="for the labelled job, the folder in which labels arrive",
    )
    option(
        [stream],
        "--interval",
        help="such as '1 minute'; without it, stop after catching up",
    )

    option([sql], "statement")
    option(
        [query],
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    option(
        [query],
        "--data-dir",
        required=True,
        help="folder of <table>.parquet source tables",
    )
    option(
        [erase, reconcile, features, sql, query],
        "--output",
        help="new folder to store the result in",
    )
    return parser


def run(spark: SparkSession, options: Namespace) -> int:
    """Carry out a parsed command, and return its exit status."""
    with temporary_pins():
        result = options.command(spark, options)
        if options.output:
            write_parquet(result, options.output)
        elif result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
        return int(options.strict and not result.filter("status = 'fail'").isEmpty())


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the command in ``arguments``, by default the process's own, and return its exit status."""
    options = _build_parser().parse_args(arguments)
    name = f"tallyhouse-{options.command.__name__}"
    return run(
        SparkSession.getActiveSession()
        or build_session(name, get_submitted_settings()),
        options,
    )
