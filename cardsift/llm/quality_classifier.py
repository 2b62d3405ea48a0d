"""Score document quality from text and site-level evidence using hierarchical empirical Bayes.

A logistic classifier scores each text independently. Its probabilities are then pooled by host and
by path within each host. Host means are shrunk towards the corpus mean and path means towards their
host's, with stronger shrinkage for smaller groups. Between-site variance is estimated from the
corpus by the method of moments. The path's posterior then replaces the corpus-wide prior in the
document's odds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    xxhash64,
)

from cardsift.llm import arrays, examples, tasks
from cardsift.llm.lookups import skew_join
from cardsift.llm.recurrent import sigmoid
from cardsift.sources.scratch import materialize

MAX_EXAMPLES = 8_000
MAX_EXAMPLE_BYTES = 32 << 20
_NUM_FEATURES = 256 + 5
_L2_PENALTY = 0.05
# Probabilities are clipped this far from 0 and 1 to keep the odds finite.
_EPSILON = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model over byte frequency, length and repetition features."""

    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = _extract_features(texts)
        has_words = features[:, -2] > 0
        logits = (features * self.weights).sum(axis=1)
        return np.clip(sigmoid(logits) * has_words, _EPSILON, 1 - _EPSILON)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> QualityModel:
    """Fit by Newton's method on a bounded sample of documents with a `quality` label of 0 or 1.

    With no labelled examples, the model predicts 0.5 for every text that contains words.
    """
    texts, targets = examples.sample(
        docs, labels, "quality", max_examples, max_example_bytes
    )
    batches = [
        _extract_features(chunk["text"])
        for chunk in tasks.iter_chunks([pa.record_batch({"text": texts})])
    ]
    features = np.concatenate([np.zeros((0, _NUM_FEATURES)), *batches])
    weights = np.zeros(_NUM_FEATURES)
    for _ in range(25):
        probs = sigmoid(features @ weights)
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(_NUM_FEATURES)
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - _L2_PENALTY * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(weights)


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host without `www.`, and the top-level directory of its path."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def classify(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Classify each row, returning the `carry` columns, the `pool_scores` columns and `kept`.

    Null, empty and blank texts get the minimum `text_score`. A null host or path is treated as an
    empty string. Duplicate rows each contribute to their site's statistics, and ids are ignored.
    """
    host, path = (coalesce(part.cast("string"), lit("")) for part in (host, path))
    docs_with_site = docs.select(*carry, "text", host.alias("host"), path.alias("path"))
    carry_cols = [*carry, "host", "path"]
    added_schema = "text_score double"
    scored = tasks.map_texts(
        docs_with_site,
        lambda texts: [model.probabilities(texts)],
        added_schema,
        carry_cols,
    )
    return pool_scores(materialize(scored)).withColumn(
        "kept", col("score") >= threshold
    )


def pool_scores(scored: DataFrame) -> DataFrame:
    """Add `host_prior`, `path_prior` and the final `score` to rows of `host`, `path`, `text_score`.

    Priors are computed leave-one-out to avoid double-counting a document's own score.
    """
    keyed = scored.withColumns(
        {"host_key": xxhash64("host"), "key": xxhash64("host", "path")}
    )
    path_stats = materialize(
        keyed.groupBy("host_key", "key").agg(
            count("*").cast("double").alias("path_n"),
            F.sum("text_score").alias("path_sum"),
            F.sum(col("text_score") ** 2).alias("squares"),
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host_key").agg(
            F.sum("path_n").alias("host_n"),
            F.sum("path_sum").alias("host_sum"),
            F.sum("squares").alias("squares"),
            count("*").alias("paths"),
            expr("sum(path_sum * path_sum / path_n)").alias("path_fit"),
            expr("sum(path_n * path_n) / sum(path_n)").alias("path_size"),
        )
    )
    mean, host_var_ratio, path_var_ratio = _estimate_hyperparameters(host_stats)

    def shrink_mean(level: str, prior: Column, var_ratio: float) -> Column:
        n_others = col(f"{level}_n") - 1
        sum_others = col(f"{level}_sum") - col("text_score")
        return F.round((prior + var_ratio * sum_others) / (1 + var_ratio * n_others), 9)

    def odds(probability: Column) -> Column:
        return probability / (1 - probability)

    salt_by = struct(*scored.columns)
    joined = skew_join(
        keyed, path_stats.select("key", "path_n", "path_sum"), "key", salt_by
    )
    joined = skew_join(
        joined, host_stats.select("host_key", "host_n", "host_sum"), "host_key", salt_by
    )
    joined = joined.withColumn(
        "host_prior", shrink_mean("host", lit(mean), host_var_ratio)
    )
    joined = joined.withColumn(
        "path_prior", shrink_mean("path", col("host_prior"), path_var_ratio)
    )
    posterior_odds = odds(col("text_score")) * odds(col("path_prior")) / odds(lit(mean))
    score = F.round(posterior_odds / (1 + posterior_odds), 9).alias("score")
    return joined.select(*scored.columns, "host_prior", "path_prior", score)


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the between/within-group variance ratios for hosts and paths.

    The inverse of each ratio is the prior's effective sample size, in documents.
    """
    totals = host_stats.selectExpr(
        "sum(host_n) AS n",
        "sum(host_sum) AS sum",
        "sum(squares) AS squares",
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(host_sum * host_sum / host_n) AS host_fit",
        "sum(path_fit) AS path_fit",
        "sum(host_n * host_n) / sum(host_n) AS host_size",
        "sum(path_size) AS path_size",
    ).first()
    if not totals.hosts:
        return 0.5, 0.0, 0.0

    def variance_ratio(
        n_groups: int, fit: float, size: float, n_parents: int, parent_fit: float
    ) -> float:
        if n_groups in (n_parents, totals.n):
            return 0.0
        within_var = max((totals.squares - fit) / (totals.n - n_groups), _EPSILON)
        between_var = (fit - parent_fit - (n_groups - n_parents) * within_var) / (
            totals.n - size
        )
        return max(between_var, 0.0) / within_var

    return (
        totals.sum / totals.n,
        variance_ratio(
            totals.hosts, totals.host_fit, totals.host_size, 1, totals.sum**2 / totals.n
        ),
        variance_ratio(
            totals.paths,
            totals.path_fit,
            totals.path_size,
            totals.hosts,
            totals.host_fit,
        ),
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Build the feature matrix: square roots of the 256 byte frequencies, distinct word and trigram
    ratios, log bytes per word, log word count and an intercept."""
    data, offsets = arrays.utf8_buffers(texts)
    n_bytes = np.diff(offsets)
    byte_counts = [
        np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
    ]
    words = arrays.split_words(texts)
    n_words = np.diff(words.offsets)

    def distinct_ngram_ratio(width: int) -> np.ndarray:
        hashes, bounds = arrays.shingles(words, width)
        return np.diff(arrays.distinct_per_row(hashes, bounds)[1]) / np.maximum(
            np.diff(bounds), 1
        )

    return np.column_stack(
        [
            np.sqrt(np.array(byte_counts) / np.maximum(n_bytes, 1)[:, None]),
            distinct_ngram_ratio(1),
            distinct_ngram_ratio(3),
            np.log1p(n_bytes / np.maximum(n_words, 1)) / 10,
            np.log1p(n_words) / 10,
            np.ones(len(n_bytes)),
        ]
    )
