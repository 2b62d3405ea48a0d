"""Parity checks between two implementations of the same features or scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from cardsift import schemas
from cardsift.functions.features import FEATURES, NUMERIC_FEATURES
from cardsift.operators import feedback
from cardsift.operators.keys import salted_left_join
from cardsift.operators.ranking import top_per_group
from cardsift.operators.shaping import explode_variants

# Absolute differences at or above these tolerances count as mismatches.
FEATURE_TOLERANCE = 1e-6
SCORE_TOLERANCE = 1e-4


def _abs_diff_sql(name: str) -> str:
    """Build SQL for the absolute difference between a feature and its `f_` counterpart.

    The expression is null unless both values are finite numbers.
    """
    if name not in NUMERIC_FEATURES:
        return "double(NULL)"
    if schemas.MODEL_FEATURES[f"f_{name}"].dataType == schemas.LONG:
        exact_diff = f"double(try_subtract({name}, f_{name}))"
        return f"abs(coalesce({exact_diff}, double({name}) - f_{name}))"
    both_finite = f"abs({name}) < double('inf') AND abs(f_{name}) < double('inf')"
    return f"if({both_finite}, abs({name} - f_{name}), NULL)"


def _mismatch_sql(name: str) -> str:
    """Build a null-safe SQL predicate for whether a feature differs from its `f_` counterpart."""
    if name == "category":
        return "NOT category <=> f_category"
    if name == "is_night":
        return "NOT string(is_night) <=> lower(string(f_is_night))"
    either_present = f"{name} IS NOT NULL OR f_{name} IS NOT NULL"
    return f"coalesce({_abs_diff_sql(name)} >= {FEATURE_TOLERANCE}D, {either_present})"


def feature_parity(logged: DataFrame, computed: DataFrame) -> DataFrame:
    """Compare each `logged` row with its transaction's `computed` features, reporting per feature."""
    feature_cols = schemas.MODEL_FEATURES.names
    deduplicated = logged.groupBy("transaction_id", *feature_cols).agg(
        count("*").alias("copies")
    )
    lookup = computed.withColumn("matched", lit(True))
    joined = salted_left_join(
        deduplicated, lookup, "transaction_id", struct(*feature_cols)
    )

    def weighted_count_sql(condition: str) -> str:
        return f"coalesce(sum(if({condition}, copies, 0)), 0)"

    totals = joined.selectExpr(
        f"{weighted_count_sql('matched')} AS compared",
        f"{weighted_count_sql('matched IS NULL')} AS unmatched",
        *(
            f"{weighted_count_sql(f'matched AND {_mismatch_sql(name)}')} AS mismatches_{name}"
            for name in FEATURES
        ),
        *(f"round(max({_abs_diff_sql(name)}), 6) AS gap_{name}" for name in FEATURES),
    )
    report = (
        {
            "feature": name,
            "mismatches": col(f"mismatches_{name}"),
            "max_difference": col(f"gap_{name}"),
        }
        for name in FEATURES
    )
    return explode_variants(totals, report, "compared", "unmatched").selectExpr(
        "feature",
        "compared",
        "unmatched",
        "mismatches",
        "max_difference",
        "compared > 0 AND mismatches = 0 AS passed",
    )


def feature_parity_gate(report: DataFrame) -> DataFrame:
    """Convert a `feature_parity` report into gate checks that also fail on unmatched logged rows."""
    return report.withColumn("passed", expr("passed AND unmatched = 0"))


def golden_sample_gate(rescored: DataFrame, expected_rows: int) -> DataFrame:
    """Validate a golden sample, comparing recomputed features and scores with its reference values."""
    score_diff_sql = "abs(fraud_score - reference_score)"
    checks = {
        "sample_size": ("count(*)", expected_rows),
        "distinct_ids": ("count(DISTINCT transaction_id)", expected_rows),
        "classes": ("count(DISTINCT is_fraud)", 2),
        "feature_mismatches": (
            f"count_if({' OR '.join(map(_mismatch_sql, FEATURES))})",
            0,
        ),
        "invalid_scores": ("count_if((fraud_score BETWEEN 0 AND 1) IS NOT TRUE)", 0),
        "score_mismatches": (
            f"count_if(({score_diff_sql} < {SCORE_TOLERANCE}D) IS NOT TRUE)",
            0,
        ),
    }
    totals = rescored.selectExpr(
        *(f"{sql} AS {name}" for name, (sql, _) in checks.items())
    )
    report = (
        {
            "check_name": name,
            "observed": col(name),
            "expected": lit(expected).cast("long"),
        }
        for name, (_, expected) in checks.items()
    )
    return explode_variants(totals, report).withColumn(
        "passed", expr("observed = expected")
    )


def pair_backends(
    score_log: DataFrame,
    primary_backend: str = feedback.PRIMARY_BACKEND,
    secondary_backend: str = feedback.SECONDARY_BACKEND,
) -> DataFrame:
    """Return each backend's latest response and the score `difference`, per model and transaction.

    A single aggregation finds both responses, which avoids a self-join on the log.
    """
    backend = col("backend")
    response = struct(*feedback.REPLY_ORDER)
    responses = feedback.replies(score_log).filter(
        backend.isin(primary_backend, secondary_backend)
    )
    pairs = responses.groupBy("model_name", "transaction_id").agg(
        F.max(when(backend == primary_backend, response)).alias("warehouse"),
        F.max(when(backend == secondary_backend, response)).alias("embedded"),
    )
    return pairs.selectExpr(
        "*", "abs(warehouse.fraud_score - embedded.fraud_score) AS difference"
    )


def score_parity(pairs: DataFrame, tolerance: float = SCORE_TOLERANCE) -> DataFrame:
    """Check per model that both backends scored the same transactions with valid, matching scores."""
    response_count = count("warehouse") + count("embedded")
    valid_score_count = count("warehouse.fraud_score") + count("embedded.fraud_score")
    report = pairs.groupBy("model_name").agg(
        count("warehouse").alias("warehouse_ids"),
        count("embedded").alias("embedded_ids"),
        count_if(isnull("warehouse") | isnull("embedded")).alias("unmatched_ids"),
        (response_count - valid_score_count).alias("invalid_scores"),
        F.max("difference").alias("max_difference"),
        count_if(col("difference") >= tolerance).alias("out_of_tolerance"),
    )
    return report.selectExpr(
        "*", "unmatched_ids + invalid_scores + out_of_tolerance = 0 AS passed"
    )


def worst_mismatches(
    pairs: DataFrame,
    largest: int = 5,
    by_score: int = 15,
    tolerance: float = SCORE_TOLERANCE,
) -> DataFrame:
    """Rank each model's largest differences ('largest') and top-scoring mismatches ('by_score').

    If a model has no pair out of tolerance, 'by_score' lists its highest scores instead.
    """
    scores = pairs.filter("difference IS NOT NULL").selectExpr(
        "model_name",
        "transaction_id",
        "warehouse.fraud_score AS warehouse_score",
        "embedded.fraud_score AS embedded_score",
        "difference",
    )
    difference = col("difference")
    score = col("warehouse_score")
    is_mismatch = difference >= tolerance
    ranking_specs = [
        {"listing": "largest", "size": largest, "preferred": True, "by": difference},
        {
            "listing": "by_score",
            "size": by_score,
            "preferred": is_mismatch,
            "by": score,
        },
    ]
    group_cols = ["model_name", "listing"]
    order = [desc("preferred"), desc("by"), "transaction_id"]
    candidates = explode_variants(scores, ranking_specs, *scores.columns)
    top_ranked = top_per_group(candidates, group_cols, max(largest, by_score), order)
    any_preferred = F.max("preferred").over(Window.partitionBy(*group_cols))
    selected = top_ranked.withColumn("best", any_preferred).filter(
        "place <= size AND preferred = best"
    )
    return selected.select(*group_cols, "place", *scores.columns[1:])
