"""Queries for deployed model performance on live traffic and parity between scoring backends."""

from pyspark.sql import DataFrame, SparkSession

from cardsift import schemas
from cardsift.operators import (
    analytics,
    encoding,
    feedback,
    gates,
    metrics,
    parity,
    unified,
)
from cardsift.operators.splits import split_into_loads
from cardsift.plans import upkeep
from cardsift.queries import inputs
from cardsift.sources import tables
from cardsift.sources.datasets import read_table
from cardsift.sources.lake import Lake
from cardsift.sources.scratch import materialize


def served_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fraud score per transaction, model and backend."""
    return feedback.latest_served_scores(read_table(spark, data_dir, "score_log"))


def late_label_merge(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert all dispute outcomes in batches and return the resulting label table.

    Outcomes arrive days after a transaction and can supersede earlier ones.
    """
    lake = Lake.scratch(spark)
    for batch_df in split_into_loads(
        read_table(spark, data_dir, "late_labels"), "labelled_at", num_batches
    ):
        upkeep.merge_labels(lake, batch_df)
    return lake.table(tables.LABELS).read()


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.latest_labels(read_table(spark, data_dir, "late_labels"))


def _load_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.build_decisions(
        served_scores(spark, data_dir), _load_labels(spark, data_dir)
    )


def labelled_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served decisions that have a label, flagged as correct or incorrect."""
    return feedback.labelled(_load_decisions(spark, data_dir))


def served_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, precision, F1, exact ROC AUC and accuracy for each deployed model."""
    report = metrics.evaluate(labelled_decisions(spark, data_dir))
    return report.select("model_name", "row_count", "frauds", *metrics.METRICS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each deployed model."""
    return metrics.confusion_matrix(labelled_decisions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each deployed model.

    It shows the fraud detected and the legitimate transactions blocked at each threshold.
    """
    return metrics.roc_curve(labelled_decisions(spark, data_dir))


def decision_bands(
    spark: SparkSession,
    data_dir: str,
    max_block_fpr: float = 0.01,
    max_review_fpr: float = 0.05,
) -> DataFrame:
    """Derive block, review and approve thresholds from two false-positive rate limits."""
    return metrics.decision_bands(
        labelled_decisions(spark, data_dir), max_block_fpr, max_review_fpr
    )


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for each deployed model, including the labelled decision count.

    Unlabelled transactions are never treated as legitimate, which would skew recent metrics.
    """
    return feedback.daily_metrics(_load_decisions(spark, data_dir))


def live_fraud_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live and historical fraud rates by category and hour."""
    transactions = inputs.load_unified_transactions(spark, data_dir)
    return analytics.live_fraud_analytics(transactions, _load_labels(spark, data_dir))


def feature_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare features logged at serving time with recomputed ones and log the gate result.

    A mismatch indicates training-serving skew.
    """
    live = read_table(spark, data_dir, "stream_transactions")
    computed = encoding.feature_table(
        unified.first_arrivals(live, schemas.SCORING_INPUT.names)
    )
    logged = read_table(spark, data_dir, "feature_log")
    report = materialize(parity.feature_parity(logged, computed))
    gates.evaluate_gate("feature_parity", parity.feature_parity_gate(report))
    return report


def score_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both backends scored the same transactions and returned matching scores."""
    return parity.score_parity(
        parity.pair_backends(read_table(spark, data_dir, "score_log"))
    )


def worst_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions with the largest score differences between the two backends."""
    return parity.worst_mismatches(
        parity.pair_backends(read_table(spark, data_dir, "score_log"))
    )
