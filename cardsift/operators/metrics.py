"""Binary classification metrics for fraud scores.

Every operator expects `model_name`, `fraud_score` and `is_fraud` columns. Rows are unweighted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cardsift.functions.scores import METRIC_THRESHOLD, fraud_count
from cardsift.operators.ranking import with_running_totals
from cardsift.operators.shaping import explode_variants

METRICS = ("recall", "precision", "f1", "roc_auc", "accuracy")


def _cumulative_counts_by_score(scored: DataFrame) -> DataFrame:
    """Per model and distinct score, count each class at that score, at or above it, and in total."""
    counts_by_score = scored.groupBy(
        "model_name", col("fraud_score").alias("threshold")
    ).agg(
        fraud_count().alias("step_frauds"),
        expr("count_if(is_fraud = 0) AS step_honest"),
    )
    total_cols = {
        "step_frauds": ("true_positives", "all_frauds"),
        "step_honest": ("false_positives", "all_honest"),
    }
    return with_running_totals(
        counts_by_score, "model_name", [desc("threshold")], total_cols
    ).withColumns(
        {
            "recall": try_divide("true_positives", "all_frauds"),
            "false_positive_rate": try_divide("false_positives", "all_honest"),
        }
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC curve, with one point per distinct score and no binning."""
    return _cumulative_counts_by_score(scored).select(
        "model_name",
        "threshold",
        "true_positives",
        "false_positives",
        "recall",
        "false_positive_rate",
    )


def evaluate(scored: DataFrame, threshold: float = METRIC_THRESHOLD) -> DataFrame:
    """Compute `row_count`, `frauds`, the confusion matrix counts and `METRICS` for each model.

    The ROC AUC is exact: the fraction of (fraud, legitimate) pairs in which the fraud scores higher,
    with ties counting as half. Pair counts use decimals because they can overflow 64-bit integers.
    """
    is_flagged = col("threshold") >= threshold

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    half_pairs = expr(
        "CAST(step_honest AS DECIMAL(18)) * (2 * true_positives - step_frauds)"
    )
    counts = (
        _cumulative_counts_by_score(scored)
        .groupBy("model_name")
        .agg(
            sum_if("step_frauds", is_flagged).alias("tp"),
            sum_if("step_honest", is_flagged).alias("fp"),
            sum_if("step_frauds", ~is_flagged).alias("fn"),
            sum_if("step_honest", ~is_flagged).alias("tn"),
            F.sum(half_pairs).cast("double").alias("half_pairs"),
        )
    )
    return counts.selectExpr(
        "model_name",
        "tp + fp + fn + tn AS row_count",
        "tp + fn AS frauds",
        "tp",
        "fp",
        "fn",
        "tn",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
        "try_divide(half_pairs, 2D * (tp + fn) * (fp + tn)) AS roc_auc",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
    )


def confusion_matrix(
    scored: DataFrame, threshold: float = METRIC_THRESHOLD
) -> DataFrame:
    """Return each model's confusion matrix: a row per true label, a column per predicted label."""
    is_flagged = col("fraud_score") >= threshold

    def build_matrix_row(label: int) -> Column:
        has_label = col("is_fraud") == label
        return struct(
            lit(label).cast("long").alias("is_fraud"),
            count_if(has_label & ~is_flagged).alias("predicted_legit"),
            count_if(has_label & is_flagged).alias("predicted_fraud"),
        )

    matrices = scored.groupBy("model_name").agg(
        array(build_matrix_row(0), build_matrix_row(1)).alias("matrix")
    )
    return matrices.select("model_name", inline("matrix"))


def decision_bands(
    scored: DataFrame, max_block_fpr: float = 0.01, max_review_fpr: float = 0.05
) -> DataFrame:
    """Compute the block, review and approve score bands from two false-positive rate limits.

    Each threshold is the lowest score that stays within its limit, or null if none does. Band
    counts are derived from the ROC curve, which avoids a second scan of the scored rows.
    """

    def find_cutoff(max_fpr: float) -> Column:
        within_limit = col("false_positive_rate") <= max_fpr

        def max_within_limit(count_sql: str) -> Column:
            return F.max(when(within_limit, expr(count_sql)).otherwise(0))

        return struct(
            F.min(when(within_limit, col("threshold"))).alias("score"),
            max_within_limit("true_positives + false_positives").alias("transactions"),
            max_within_limit("true_positives").alias("frauds"),
        )

    cutoffs = (
        _cumulative_counts_by_score(scored)
        .groupBy("model_name")
        .agg(
            find_cutoff(max_block_fpr).alias("block"),
            find_cutoff(max_review_fpr).alias("review"),
            expr("max(all_frauds + all_honest) AS all_transactions"),
            expr("max(all_frauds) AS all_frauds"),
        )
    )
    bands = {
        "block": ("block.score", "block.{0}"),
        "review": ("review.score", "greatest(review.{0} - block.{0}, 0)"),
        "approve": ("0D", "all_{0} - greatest(review.{0}, block.{0})"),
    }
    report = (
        {
            "band": band,
            "min_score": expr(score_sql),
            "transactions": expr(count_template.format("transactions")),
            "frauds": expr(count_template.format("frauds")),
        }
        for band, (score_sql, count_template) in bands.items()
    )
    return explode_variants(cutoffs, report, "model_name")
