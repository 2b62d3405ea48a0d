"""Serving queries: export the boosted model, validate the export, and score requests and events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cardsift.models import scoring, training
from cardsift.models.registry import Registry
from cardsift.operators import events, gates, layers, requests, resends, splits
from cardsift.operators.parity import SCORE_TOLERANCE
from cardsift.plans import release, upkeep
from cardsift.queries import inputs
from cardsift.sources import tables
from cardsift.sources.datasets import read_table, stream_table
from cardsift.sources.feeds import Feed
from cardsift.sources.json_files import read_scoring_json
from cardsift.sources.lake import Lake
from cardsift.sources.scratch import materialize, create_scratch_folder
from cardsift.streaming import drills
from cardsift.streaming.live import start_live_ingest
from cardsift.streaming.runner import Run
from cardsift.streaming.scoring import start_replies


def request_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize scoring requests into typed model inputs with UTC timestamps.

    The hour is a feature, so all representations of an instant must parse to the same timestamp.
    """
    return requests.normalize_requests(read_table(spark, data_dir, "score_requests"))


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request and list all of its invalid fields.

    Reporting every violation lets the caller fix them all at once.
    """
    validated = requests.validate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return validated.selectExpr(
        "request_id", "violations IS NULL AS accepted", "violations"
    )


def model_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the model twice, load the latest version, and compare fitted and reloaded scores."""
    dataset = training.training_set(inputs.materialize_silver(spark, data_dir))
    fitted = training.train_boosted(dataset)
    registry = Registry(spark, create_scratch_folder(spark, "models"))
    registry.export(fitted)
    registry.export(fitted)
    reloaded = registry.load()

    scored = fitted.score(layers.select_scoring_input(dataset.held_out), "fitted_score")
    return reloaded.score(scored, "reloaded_score").select(
        "transaction_id",
        lit(reloaded.version).cast("long").alias("model_version"),
        "fitted_score",
        "reloaded_score",
        (expr("abs(fitted_score - reloaded_score)") < SCORE_TOLERANCE).alias("agrees"),
    )


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score a file of requests with the deployed model and return the responses."""
    return release.score_requests(
        str(inputs.deployed(spark, data_dir).folder),
        read_table(spark, data_dir, "score_requests"),
        f"{create_scratch_folder(spark, 'scoring')}/replies",
    )


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response table after interrupting and restarting the scoring stream once."""
    registry = inputs.deployed(spark, data_dir)
    lake = Lake.scratch(spark)
    responses = lake.table(tables.REPLIES)
    drills.run_with_restart(
        lambda request_stream, run_config: start_replies(
            request_stream, registry, responses, run_config
        ),
        read_table(spark, data_dir, "score_requests"),
        lake.root,
    )
    return responses.read()


def stream_score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score the live feed in a single streaming query."""
    model = inputs.deployed(spark, data_dir).load()
    lake = Lake.scratch(spark)
    messages = stream_table(spark, data_dir, "broker_messages")
    run_config = Run(f"{lake.root}/progress")
    start_live_ingest(messages, lake, run_config, model=model).awaitTermination()
    return lake.table(tables.SCORED_LIVE).read()


def live_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, validate, store and score the feed, returning each remaining message's outcome.

    The feed arrives in two batches, with sink constraints enforced and one transient write failure
    injected. Stored rows include their transaction's first arrival time from the unified view.
    """
    model = inputs.deployed(spark, data_dir).load()
    lake = Lake.scratch(spark)
    upkeep.provision(lake)
    feed = Feed(spark, lake.root / "feed")
    run_config = Run(f"{lake.root}/progress")
    messages = read_table(spark, data_dir, "broker_messages")
    targets = drills.FaultInjectingLake(spark, lake.root, lake.prefix), lake
    for target, batch in zip(
        targets, splits.split_into_loads(messages, "received_at", 2)
    ):
        feed.deliver(batch, resends.AS_RECEIVED)
        options = {"drop_resends": True, "constraints": events.purchase_date_within()}
        start_live_ingest(
            feed.stream(), target, run_config, model=model, **options
        ).awaitTermination()

    view = spark.table(lake.catalog_name(tables.UNIFIED_VIEW)).filter(
        "origin = 'stream'"
    )
    arrivals = view.selectExpr("transaction_id", "arrived_at AS first_arrived_at")
    join_keys = ["message_id", "processed_at"]
    scores = (
        lake.table(tables.SCORED_LIVE)
        .read()
        .select(*join_keys, "fraud_score", "decision")
    )
    stored = (
        lake.table(tables.LIVE)
        .read()
        .join(scores, join_keys)
        .join(arrivals, "transaction_id")
    )
    stored = stored.selectExpr(
        *join_keys,
        "transaction_id",
        "'stored' AS outcome",
        "string(NULL) AS error_reason",
        "first_arrived_at",
        "fraud_score",
        "decision",
    )
    outcome = expr(
        "if(startswith(error_reason, 'sink_rejected:'), 'refused', 'invalid')"
    )
    errors = (
        lake.table(tables.ERRORS)
        .read()
        .drop("raw_payload")
        .withColumn("outcome", outcome)
    )
    return stored.unionByName(errors, allowMissingColumns=True)


def stored_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both models, then evaluate, explain and apply each using only its exported artifacts.

    A deployed model must be inspectable without retraining.
    """
    ml_input = materialize(layers.ml_input(inputs.silver(spark, data_dir)))
    dataset = training.training_set(ml_input)
    registry = Registry(spark, create_scratch_folder(spark, "models"))
    models = training.train_logistic(dataset), training.train_boosted(dataset)
    versions = [registry.export(model) for model in models]
    logistic, boosted = (
        release.model_report(str(registry.folder), v, ml_input) for v in versions
    )
    return logistic.unionByName(boosted)


def golden_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the boosted model's golden sample to JSON and read it back.

    The sample records inputs, features and scores as a baseline for validating later exports.
    """
    history = inputs.materialize_silver(spark, data_dir)
    model = training.train_boosted(training.training_set(history))
    path = f"{create_scratch_folder(spark, 'release')}/golden_sample"
    release.export_golden_sample(model, history, path)
    return read_scoring_json(spark, path, scoring.GOLDEN_SAMPLE, typed=False)


def serving_parity_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run release checks on an exported model against its golden sample and log the result.

    An export that computes a feature differently still returns plausible scores, so only a
    parity check detects the mismatch.
    """
    history = inputs.materialize_silver(spark, data_dir)
    model = training.train_boosted(training.training_set(history))
    release_dir = create_scratch_folder(spark, "release")
    models_path = f"{release_dir}/models"
    sample_path = f"{release_dir}/golden_sample"
    release.export_golden_sample(model, history, sample_path)
    Registry(spark, models_path).export(model)

    checks = materialize(release.run_release_checks(spark, models_path, sample_path))
    gates.evaluate_gate("serving_parity", checks)
    return checks


def timestamp_format_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which timestamp formats scoring accepts and which silently change hour and score."""
    history = inputs.materialize_silver(spark, data_dir)
    model = training.train_boosted(training.training_set(history))
    return scoring.score_time_formats(model, splits.validation_window(history))
