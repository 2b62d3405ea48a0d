"""Monitoring of deployed models by joining logged scoring responses with late-arriving labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, to_date

from cardsift import schemas
from cardsift.functions import scores
from cardsift.operators.keys import max_row_per_key

# Decisions are based on the primary backend; the secondary backend is used for comparison.
PRIMARY_BACKEND = "warehouse"
SECONDARY_BACKEND = "embedded"

# Sort keys whose maximum is the latest response or label. Label timestamp ties resolve to fraud.
REPLY_ORDER = ("scored_at", "reply_id", "fraud_score")
LABEL_ORDER = ("labelled_at", "is_fraud")


def replies(score_log: DataFrame) -> DataFrame:
    """Return the logged responses that have a transaction ID, adding a nullable `fraud_score`."""
    responses_with_id = score_log.filter("transaction_id IS NOT NULL")
    return responses_with_id.withColumn(
        "fraud_score", scores.fraud_probability("class_probs")
    )


def latest_served_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest response per transaction, model and backend, even if its score is invalid."""
    keys = ["transaction_id", "model_name", "backend"]
    columns = [*keys, "fraud_score", "scored_at"]
    return max_row_per_key(replies(score_log), keys, REPLY_ORDER, columns)


def latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest valid label per transaction. Invalid labels never override earlier ones."""
    valid_labels = labels.filter("transaction_id IS NOT NULL AND is_fraud IN (0, 1)")
    return max_row_per_key(
        valid_labels, ["transaction_id"], LABEL_ORDER, schemas.LABELS.names
    )


def build_decisions(
    served_scores: DataFrame,
    labels: DataFrame,
    backend: str = PRIMARY_BACKEND,
    threshold: float = scores.DECISION_THRESHOLD,
) -> DataFrame:
    """Derive a decision for each valid score. `is_fraud` and `hit` are null until a label arrives."""
    valid_scores = served_scores.filter(
        (col("backend") == backend) & isnotnull("fraud_score")
    )
    decisions = valid_scores.withColumn("decision", scores.decision(threshold))
    return decisions.join(labels, "transaction_id", "left").select(
        "model_name",
        "transaction_id",
        "fraud_score",
        "scored_at",
        "decision",
        "is_fraud",
        scores.is_correct_prediction().alias("hit"),
    )


def labelled(decisions: DataFrame) -> DataFrame:
    """Return the decisions that have a ground-truth label."""
    return decisions.filter("is_fraud IS NOT NULL")


def daily_metrics(decisions: DataFrame) -> DataFrame:
    """Compute decision, label and outcome counts, recall and precision per model and day."""
    by_model_and_day = decisions.groupBy(
        "model_name", to_date("scored_at").alias("score_date")
    )
    return by_model_and_day.agg(
        expr("count(*) AS scored"),
        expr("count_if(decision = 'FRAUD') AS flagged"),
        expr("count(is_fraud) AS labelled"),
        expr("count_if(is_fraud = 1) AS frauds"),
        expr("count_if(decision = 'FRAUD' AND is_fraud = 1) AS caught"),
        expr("count_if(decision = 'FRAUD' AND is_fraud = 0) AS false_alarms"),
    ).selectExpr(
        "*",
        "try_divide(caught, frauds) AS recall",
        "try_divide(caught, caught + false_alarms) AS precision",
    )
