"""Column expressions that derive fraud scores, decisions and outcomes from class probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# The decision threshold is lower than the one used for metrics because missed fraud costs more
# than a false positive.
DECISION_THRESHOLD = 0.30
METRIC_THRESHOLD = 0.5


def fraud_probability(class_probs: str) -> Column:
    """Return the probability of the first entry labelled '1', or null if missing or outside [0, 1]."""
    probability = (
        f"get({class_probs}.prob, int(array_position({class_probs}.label, '1')) - 1)"
    )
    return expr(f"if({probability} BETWEEN 0 AND 1, {probability}, NULL)")


def decision(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 'FRAUD' if `fraud_score` is at or above the threshold, otherwise 'LEGIT'."""
    return when(col("fraud_score") >= threshold, "FRAUD").otherwise("LEGIT")


def is_correct_prediction() -> Column:
    """Check whether `decision` matches the label."""
    return expr("(decision = 'FRAUD') = (is_fraud = 1)")


def fraud_count() -> Column:
    """Count the rows labelled as fraud."""
    return expr("count_if(is_fraud = 1)")
