"""Model scoring for holdout data, requests, live events and parity samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cardsift import schemas
from cardsift.functions import rules, scores
from cardsift.functions.conversions import to_iso_timestamp
from cardsift.functions.features import FEATURES, feature
from cardsift.models.model import LABEL, FraudModel
from cardsift.operators import layers, metrics
from cardsift.operators.parity import SCORE_TOLERANCE
from cardsift.operators.ranking import top
from cardsift.operators.requests import validate_requests
from cardsift.operators.shaping import explode_variants

GOLDEN_SAMPLE = schemas.build_schema(
    schemas.SCORING_INPUT,
    schemas.build_schema(is_fraud=schemas.LONG, reference_score=schemas.DOUBLE),
    schemas.MODEL_FEATURES,
)

# Timestamp formats that clients send, as (pattern, UTC offset in hours).
TIME_FORMATS = {
    "plain": ("yyyy-MM-dd HH:mm:ss", 0),
    "plus_00": ("yyyy-MM-dd HH:mm:ss'+00'", 0),
    "utc_word": ("yyyy-MM-dd HH:mm:ss' UTC'", 0),
    "iso": ("yyyy-MM-dd'T'HH:mm:ss", 0),
    "iso_z": ("yyyy-MM-dd'T'HH:mm:ss'Z'", 0),
    "offset": ("yyyy-MM-dd'T'HH:mm:ss'-03:00'", -3),
    "local_no_zone": ("yyyy-MM-dd HH:mm:ss", -3),
}


def scores_by_model(models: Sequence[FraudModel], labelled: DataFrame) -> DataFrame:
    """Return `model_name`, `fraud_score` and the label per row and model, for evaluation."""
    variants = []
    for index, model in enumerate(models):
        labelled = model.score(labelled, f"score_{index}")
        variants.append(
            {"model_name": model.name, "fraud_score": col(f"score_{index}")}
        )
    return explode_variants(labelled, variants, LABEL)


def compare_models(models: Sequence[FraudModel], labelled: DataFrame) -> DataFrame:
    """Return confusion matrix counts and metrics for each model, evaluated on the same rows."""
    report = metrics.evaluate(scores_by_model(models, labelled))
    report = report.withColumnsRenamed(
        {"row_count": "eval_rows", "frauds": "eval_frauds"}
    )
    return report.withColumns({m: F.round(m, 4) for m in metrics.METRICS}).orderBy(
        "model_name"
    )


def attach_labels(scored: DataFrame, labelled: DataFrame) -> DataFrame:
    """Inner join labels to scored rows. Rows with a null `transaction_id` are dropped."""
    return scored.join(labelled.select("transaction_id", LABEL), "transaction_id")


def top_scored_transactions(
    model: FraudModel, labelled: DataFrame, limit: int = 20
) -> DataFrame:
    """Score rows without their labels and return the top `limit` with decision and outcome.

    Every row with an id has a label, so the label join can run after the limit.
    """
    scored = model.score(layers.select_scoring_input(labelled)).filter(
        "transaction_id IS NOT NULL"
    )
    top_scored = top(scored, limit, [desc("fraud_score"), "transaction_id"])
    decisions = attach_labels(top_scored, labelled).withColumn(
        "decision", scores.decision()
    )
    return decisions.orderBy("place").select(
        "place",
        "transaction_id",
        date_format("transaction_ts", "dd/MM HH:mm").alias("time_text"),
        "category",
        F.round("amount", 2).alias("amount"),
        F.round("fraud_score", 4).alias("fraud_score"),
        "decision",
        LABEL,
        scores.is_correct_prediction().alias("hit"),
    )


def _reply_columns(model: FraudModel) -> dict[str, Column]:
    return {
        "fraud_score": F.round("fraud_score", 6),
        "model_version": lit(model.version).cast("long"),
    }


def answer_requests(model: FraudModel, requests: DataFrame) -> DataFrame:
    """Return one reply per request: the score and model version, or all validation errors."""
    is_valid = isnull("violations")
    reply_cols = {
        name: when(is_valid, value) for name, value in _reply_columns(model).items()
    }
    reply_cols["status"] = when(is_valid, "scored").otherwise("rejected")
    scored = model.score(validate_requests(requests))
    return scored.withColumns(reply_cols).select(*schemas.REPLIES.names)


def score_events(model: FraudModel, live: DataFrame) -> DataFrame:
    """Add the score, decision and model version to cleaned live events."""
    scored = model.score(live).withColumns(_reply_columns(model))
    return scored.withColumn("decision", scores.decision()).select(
        *schemas.SCORED_LIVE.names
    )


def valid_holdout(records: DataFrame) -> DataFrame:
    """Cast holdout records and keep those that pass batch validation, without deduplicating."""
    valid = layers.cast_records(records, ["record_no"]).filter(rules.valid_for_batch())
    return layers.select_scoring_input(valid, "record_no", LABEL)


def score_holdout(model: FraudModel, records: DataFrame) -> DataFrame:
    """Return the score and label of each valid holdout record."""
    return model.score(valid_holdout(records)).select(*schemas.HOLDOUT_SCORES.names)


def golden_sample(model: FraudModel, sample: DataFrame) -> DataFrame:
    """Build a golden sample: labelled rows with this model's reference scores and features."""
    scored = model.score(layers.select_scoring_input(sample), "reference_score")
    return attach_labels(model.with_features(scored), sample).select(
        *GOLDEN_SAMPLE.names
    )


def rescore(model: FraudModel, golden: DataFrame) -> DataFrame:
    """Recompute `fraud_score` and features for a golden sample, keeping the reference values."""
    reference = struct(LABEL, "reference_score", *schemas.MODEL_FEATURES.names).alias(
        "recorded"
    )
    inputs = golden.select(*schemas.SCORING_INPUT.names, reference)
    return model.with_features(model.score(inputs)).selectExpr(
        "transaction_id",
        "fraud_score",
        *(f"f_{name} AS {name}" for name in FEATURES),
        "recorded.*",
    )


def score_time_formats(model: FraudModel, df: DataFrame) -> DataFrame:
    """Round-trip timestamps through each format and the request parser, then compare scores."""
    hour = feature("hour")
    is_night = feature("is_night")
    baseline = model.score(df.select(*schemas.MODEL_INPUTS), "true_score")
    baseline = baseline.withColumns({"true_hour": hour, "true_night": is_night})
    variants = (
        {
            "format_name": name,
            "text": date_format(
                expr(f"transaction_ts + INTERVAL {utc_offset} HOURS"), pattern
            ),
        }
        for name, (pattern, utc_offset) in TIME_FORMATS.items()
    )
    formatted = explode_variants(
        baseline, variants, *baseline.drop("transaction_ts").columns
    )
    rescored = model.score(
        formatted.withColumn("transaction_ts", to_iso_timestamp("text"))
    )

    score_diff = when(
        isnotnull("transaction_ts"), expr("abs(fraud_score - true_score)")
    )
    report = rescored.groupBy("format_name").agg(
        count("*").alias("row_count"),
        count("transaction_ts").alias("accepted"),
        count_if(hour != col("true_hour")).alias("hour_changed"),
        count_if(is_night != col("true_night")).alias("night_changed"),
        F.max(score_diff).alias("max_score_difference"),
    )
    is_usable = expr(
        f"accepted = row_count AND max_score_difference < {SCORE_TOLERANCE}D"
    )
    return report.withColumn("usable", is_usable)
