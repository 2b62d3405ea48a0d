"""Command-line interface with one subcommand per job."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsift import schemas
from cardsift.models import scoring, training
from cardsift.models.registry import Registry
from cardsift.operators import events, gates
from cardsift.plans import (
    backfill,
    batch,
    compaction,
    incremental,
    release,
    reports,
    upkeep,
)
from cardsift.queries import deployed, layers, live, monitoring, quality, serving
from cardsift.queries import training as training_queries
from cardsift.session import build_session
from cardsift.sources import tables
from cardsift.sources.csv_files import HOLDOUT_PREFIX, Landing
from cardsift.sources.feeds import Feed
from cardsift.sources.files import Location
from cardsift.sources.lake import Lake
from cardsift.streaming import dashboards, ingest
from cardsift.streaming.live import start_live_ingest
from cardsift.streaming.runner import Run
from cardsift.streaming.scoring import start_replies

log = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (
        layers,
        quality,
        live,
        monitoring,
        training_queries,
        serving,
        deployed,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming jobs and their target tables, keyed by the name passed to the `follow` command.
_STREAMING_JOBS = {
    "first-arrivals": (ingest.start_first_arrival_merge, tables.FIRST_ARRIVALS),
    "counters": (dashboards.start_counters, tables.EVENT_COUNTS),
    "throughput": (dashboards.start_throughput, tables.THROUGHPUT_WINDOWS),
    "latency": (dashboards.start_latency, tables.LATENCY_WINDOWS),
}


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake.existing(spark, args.lake, args.prefix)


def _create_landing(spark: SparkSession, args: Namespace) -> Landing:
    return Landing(spark, args.landing, quoted_line_breaks=not args.single_line_records)


def _create_feed(
    spark: SparkSession, args: Namespace, schema: StructType = schemas.ENVELOPE
) -> Feed:
    if not Location(spark, args.feed).exists():
        raise FileNotFoundError(f"there is no feed in {args.feed}")
    return Feed(spark, args.feed, schema)


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)


def provision(spark: SparkSession, args: Namespace) -> None:
    """Create the layers, the stream tables and the unified view."""
    upkeep.provision(Lake(spark, args.lake, args.prefix))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Build the bronze, silver and gold layers from the CSV files in the landing zone."""
    lake = Lake(spark, args.lake, args.prefix)
    expectations = gates.Expectations(args.min_rows, args.holdout_start)
    gate_runner = batch.Inspection(expectations, args.strict)
    batch.refresh(_create_landing(spark, args), lake, args.now, gate_runner, args.up_to)
    batch.layer_volumes(lake).show()


def merge_files(spark: SparkSession, args: Namespace) -> None:
    """Merge newly landed CSV files into silver and refresh the affected dates in gold."""
    changed_dates = incremental.merge_and_refresh(
        _create_landing(spark, args), _open_lake(spark, args), args.now
    )
    log.info("%d dates changed", len(changed_dates))


def merge_labels(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of dispute outcomes into the label table."""
    labels_df = spark.read.schema(schemas.LABELS).parquet(args.labels)
    log.info(
        "%d dates of labels changed",
        len(upkeep.merge_labels(_open_lake(spark, args), labels_df)),
    )


def expire_errors(spark: SparkSession, args: Namespace) -> None:
    """Drop dates older than the retention period from the error table."""
    expired_dates = upkeep.expire_errors(_open_lake(spark, args), args.now, args.days)
    log.info("expired: %s", ", ".join(map(str, expired_dates)) or "nothing")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the stream tables into one load per date and expire old errors."""
    lake = _open_lake(spark, args)
    _output_result(compaction.compact_stream_tables(lake, args.now, args.days), args)
    if args.list_obsolete:
        for table in compaction.list_stream_tables(lake):
            for folder in table.obsolete_folders():
                print(folder)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish unsent holdout records to a feed, in file order."""
    result = backfill.replay_files(
        _create_landing(spark, args), args.feed, args.now, args.start, args.limit
    )
    _output_result(result.malformed.orderBy("malformed_records", ascending=False), args)


def fault_drill(spark: SparkSession, args: Namespace) -> None:
    """Replay the holdout files into a new feed, inject corrupted copies and validate those copies."""
    records_df = backfill.number_in_file_order(
        _create_landing(spark, args).records(HOLDOUT_PREFIX)
    )
    _output_result(
        backfill.run_fault_drill(
            records_df, args.feed, args.now, args.every, args.faults
        ),
        args,
    )


def ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Validate a feed's events and write them to the stream and error tables."""
    lake = _open_lake(spark, args)
    run_config = Run(args.checkpoint, args.interval)
    messages_df = _create_feed(spark, args).stream()
    constraints = (
        events.purchase_date_within(*args.purchase_days) if args.purchase_days else {}
    )
    model = Registry(spark, args.models).load(args.version) if args.models else None
    start_live_ingest(
        messages_df, lake, run_config, args.drop_resends, constraints, model
    ).awaitTermination()


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates one derived table from a feed."""
    start_job, table_spec = _STREAMING_JOBS[args.table]
    messages_df = _create_feed(spark, args).stream()
    table = _open_lake(spark, args).table(table_spec)
    start_job(
        messages_df, table, Run(args.checkpoint, args.interval)
    ).awaitTermination()


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the gold model input, show its held-out metrics and export it."""
    ml_input_df = _open_lake(spark, args).table(tables.ML_INPUT).read()
    dataset = training.training_set(ml_input_df)
    if args.kind == "boosted":
        model = training.train_boosted(
            dataset, training.Boosting(min_leaf_rows=args.min_leaf_rows)
        )
    else:
        model = training.train_logistic(dataset)
    scoring.compare_models([model], dataset.held_out).show()
    if args.golden_sample:
        release.export_golden_sample(model, ml_input_df, args.golden_sample)
    log.info("exported as version %d", Registry(spark, args.models).export(model))


def model_report(spark: SparkSession, args: Namespace) -> None:
    """Evaluate, explain and apply an exported model on the gold model input."""
    ml_input_df = _open_lake(spark, args).table(tables.ML_INPUT).read()
    _output_result(release.model_report(args.models, args.version, ml_input_df), args)


def check_release(spark: SparkSession, args: Namespace) -> None:
    """Check that an exported model reproduces its golden sample."""
    checks_df = release.run_release_checks(
        spark, args.models, args.golden_sample, args.version
    )
    checks_df.show()
    gates.evaluate_gate("serving_parity", checks_df, strict=True)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a file of requests and write the replies."""
    if args.json_lines:
        requests_df = release.read_request_lines(spark, args.requests)
    else:
        requests_df = spark.read.schema(schemas.REQUESTS).parquet(args.requests)
    release.score_requests(args.models, requests_df, args.replies, args.version)


def score_feed(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of requests and write the results to the reply table."""
    requests_df = _create_feed(spark, args, schemas.REQUESTS).stream()
    registry = Registry(spark, args.models)
    reply_table = _open_lake(spark, args).table(tables.REPLIES)
    run_config = Run(args.checkpoint, args.interval)
    start_replies(
        requests_df, registry, reply_table, run_config, args.version
    ).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report against the lake tables."""
    _output_result(reports.REPORTS[args.name](_open_lake(spark, args), args.now), args)


def transactions(spark: SparkSession, args: Namespace) -> None:
    """List the stored transactions within a time range."""
    _output_result(
        reports.transactions_between(_open_lake(spark, args), args.start, args.end),
        args,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a dataset folder."""
    _output_result(QUERIES[args.name](spark, args.data_dir), args)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> ArgumentParser:
    lake, landing, clock, stream, registry, retention, output = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--prefix", default="", help="prefix of the lake's database names"
    )
    landing.add_argument(
        "--landing", required=True, help="folder with raw/train/ and holdout/"
    )
    landing.add_argument(
        "--single-line-records", action="store_true", help="no field holds a line break"
    )
    clock.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the time of this run; UTC unless it names a zone",
    )
    stream.add_argument("--feed", required=True, help="folder of the feed")
    stream.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and end"
    )
    registry.add_argument("--models", required=True, help="folder of model exports")
    registry.add_argument(
        "--version", type=_positive, help="by default the newest complete one"
    )
    retention.add_argument(
        "--days",
        type=_positive,
        default=upkeep.ERROR_RETENTION_DAYS,
        help="days of errors to keep",
    )
    output.add_argument("--output", help="new folder for the whole result, as Parquet")
    output.add_argument(
        "--show", type=_positive, default=40, help="rows to print otherwise"
    )

    parser = ArgumentParser(
        prog="cardsift", description="Card-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("provision", provision, lake)

    expectations = gates.Expectations()
    add_arg = add_command("refresh", refresh, landing, lake, clock).add_argument
    add_arg(
        "--strict", action="store_true", help="end the run at the first failed gate"
    )
    add_arg(
        "--min-rows",
        type=int,
        default=expectations.min_rows,
        help="silver must have more rows",
    )
    add_arg(
        "--holdout-start", type=date.fromisoformat, default=expectations.holdout_start
    )
    add_arg(
        "--up-to", choices=tables.LAYERS, default="gold", help="the last layer to build"
    )

    add_command("merge-files", merge_files, landing, lake, clock)
    add_arg = add_command("merge-labels", merge_labels, lake).add_argument
    add_arg("--labels", required=True, help="Parquet file or folder")
    add_command("expire-errors", expire_errors, lake, clock, retention)
    add_arg = add_command(
        "compact", compact, lake, clock, retention, output
    ).add_argument
    add_arg(
        "--list-obsolete",
        action="store_true",
        help="print the folders that may be deleted",
    )

    add_arg = add_command("replay", replay, landing, clock, output).add_argument
    add_arg("--feed", required=True, help="folder of the feed")
    add_arg(
        "--limit", type=_positive, help="records to send; by default all that are left"
    )
    add_arg(
        "--start",
        type=int,
        help="position from 0 to begin at; by default the first unsent",
    )
    add_arg = add_command(
        "fault-drill", fault_drill, landing, clock, output
    ).add_argument
    add_arg("--feed", required=True, help="folder of the new feed")
    add_arg("--every", type=_positive, default=25, help="records per corrupted copy")
    add_arg("--faults", type=_positive, help="corrupted copies at most")

    add_arg = add_command("ingest", ingest_feed, stream, lake).add_argument
    add_arg("--drop-resends", action="store_true", help="those within ten minutes")
    add_arg(
        "--purchase-days",
        type=int,
        nargs=2,
        metavar=("BACK", "AHEAD"),
        help="refuse purchases dated further than this from the day of processing",
    )
    add_arg("--models", help="also score events with a model from this folder")
    add_arg(
        "--version",
        type=_positive,
        help="of the model; by default the newest complete one",
    )
    add_command("follow", follow, stream, lake).add_argument(
        "table", choices=_STREAMING_JOBS
    )

    add_arg = add_command("train", train, lake).add_argument
    add_arg("--models", required=True, help="folder of model exports")
    add_arg("--kind", choices=("boosted", "logistic"), default="boosted")
    add_arg("--min-leaf-rows", type=_positive, default=training.Boosting.min_leaf_rows)
    add_arg("--golden-sample", help="new folder for the model's golden sample")
    add_command("model-report", model_report, registry, lake, output)
    add_arg = add_command("check-release", check_release, registry).add_argument
    add_arg("--golden-sample", required=True, help="folder of the golden sample")
    add_arg = add_command("score", score, registry).add_argument
    add_arg("--requests", required=True, help="Parquet file or folder")
    add_arg(
        "--json-lines",
        action="store_true",
        help="the requests are text, one JSON body per line",
    )
    add_arg("--replies", required=True, help="new folder for the replies")
    add_command("score-feed", score_feed, stream, lake, registry)

    add_command("report", report, lake, clock, output).add_argument(
        "name", choices=reports.REPORTS
    )
    add_arg = add_command("transactions", transactions, lake, output).add_argument
    add_arg("start", type=datetime.fromisoformat)
    add_arg("end", type=datetime.fromisoformat)
    add_arg = add_command("query", query, output).add_argument
    add_arg("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    add_arg(
        "--data-dir",
        required=True,
        help="folder with one <table>.parquet per input table",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a quality gate aborts it or an input is missing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (gates.GateFailed, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    return 0
