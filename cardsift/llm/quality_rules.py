"""Evaluate text quality using heuristic rules and similarity to a trusted target corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
estimated from the target corpus and one from the whole raw corpus. A document's score is its
log-likelihood ratio between the two, divided by its number of n-grams.

Implemented entirely with native Spark expressions, aggregations and joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from cardsift.llm.expressions import WORD_PATTERN, split_on_spaces, indexes, let
from cardsift.llm.tasks import select_texts
from cardsift.operators.shaping import select_without_inlining
from cardsift.sources.scratch import materialize

BUCKETS = 1 << 16
# The log-ratio table is broadcast. It has at most one row per bucket, regardless of corpus size.
MAX_BUCKETS = 1 << 21
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_REPEAT_WIDTH = 3
# Runs of punctuation, tabs or line breaks are separate tokens, to distinguish markup from words.
_MARKUP = r"[\p{Punct}\x09-\x0D]+"


def log_ratios(
    target: DataFrame, raw: DataFrame, buckets: int = BUCKETS, smoothing: float = 1.0
) -> DataFrame:
    """Return each observed `bucket` and its `log_ratio`, ln(p_target / p_raw).

    The underlying counts are materialized. The raw distribution uses add-one smoothing. The target
    is smoothed towards it with a weight of `smoothing` pseudo-counts per bucket, so a small target
    gives log ratios near zero and an empty target gives zeros.
    """
    target_counts, raw_counts = (
        _hash_ngrams(select_texts(docs, ()), [], buckets)
        .groupBy("bucket")
        .agg(count("*").alias(name))
        for docs, name in ((target, "in_target"), (raw, "in_raw"))
    )
    counts = materialize(target_counts.join(raw_counts, "bucket", "full").fillna(0))
    n_target, n_raw = (
        n or 0 for n in counts.agg(F.sum("in_target"), F.sum("in_raw")).first()
    )
    prior_weight = smoothing * buckets
    p_raw = (col("in_raw") + 1) / (n_raw + buckets)
    p_target = (col("in_target") + prior_weight * p_raw) / (n_target + prior_weight)
    return counts.select("bucket", log(p_target / p_raw).alias("log_ratio"))


def evaluate_quality(
    docs: DataFrame,
    target: DataFrame,
    min_log_ratio: float = -0.25,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Evaluate each row of `docs` against `target`, using `docs` as the raw corpus.

    Returns the `text_statistics` columns, then `kept` and the mean n-gram `log_ratio`. A text is
    kept if it passes the heuristic rules and its log ratio, rounded to nine decimal places, is at
    least `min_log_ratio`. To tolerate noise, the default allows n-grams to be about 20% less likely
    in the target corpus.

    Null and empty texts have a log ratio of 0 and fail the heuristic rules. Duplicate rows each
    contribute to the corpus counts and get the same result. Null ids are treated like any other id.
    """
    if not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must be between 1 and {MAX_BUCKETS}")
    ratios = log_ratios(target, docs, buckets)
    texts = select_texts(docs).withColumn("digest", xxhash64("text"))
    keys = ["doc_id", "digest"]
    join_key = struct(*keys).alias("document")
    scores = (
        _hash_ngrams(texts, keys, buckets)
        .join(broadcast(ratios), "bucket")
        .groupBy(*keys)
        .agg(F.round(avg("log_ratio"), 9).alias("log_ratio"))
        .select(join_key, "log_ratio")
    )
    scored = (
        _compute_statistics(texts, keys)
        .select("*", join_key)
        .join(scores, "document", "left")
    )
    scored = scored.drop("document", "digest").fillna({"log_ratio": 0.0})
    passes_filters = ~col("base_failed") & (col("log_ratio") >= min_log_ratio)
    return scored.select(
        *scored.drop("log_ratio").columns, passes_filters.alias("kept"), "log_ratio"
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute per-row text statistics without a shuffle. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: number of words and their total length in code points.
    - `n_symbols`: number of `#*$%&|<>` characters.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once.
    - `base_failed`: true if there are fewer than 50 words or over half are in repeated trigrams.
    """
    return _compute_statistics(select_texts(docs), ["doc_id"])


def _compute_statistics(texts: DataFrame, carry: list[str]) -> DataFrame:
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_symbols = regexp_count("text", lit("[#*$%&|<>]"))
    words = split_on_spaces(regexp_replace("text", r"[\x09-\x0D]", " "))
    tokenized = select_without_inlining(
        texts, carry, {"words": words, "lines": lines, "symbols": n_symbols}
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _repeated_words(col("words")),
    }
    stats = select_without_inlining(
        tokenized, carry, {name: n.cast("long") for name, n in counts.items()}
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return stats.withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def _repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams, sorting by 64-bit hash to make duplicates adjacent."""

    def ngram_struct(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(words[start + offset] for offset in range(_REPEAT_WIDTH))
        )
        return struct(ngram_hash.alias("content"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(ngrams, i + offset)["content"] for offset in (-1, 1)
            )
            return (ngram["content"] == prev_hash) | (ngram["content"] == next_hash)

        return F.filter(ngrams, is_duplicate)["start"]

    ngrams = transform(indexes(size(words) - _REPEAT_WIDTH + 1), ngram_struct)
    starts = let(sort_array(ngrams), find_duplicate_starts)
    positions = transform(
        starts, lambda start: sequence(start, start + _REPEAT_WIDTH - 1)
    )
    return size(array_distinct(flatten(positions)))


def _hash_ngrams(texts: DataFrame, carry: list[str], buckets: int) -> DataFrame:
    """Hash each unigram and bigram to a `bucket`. The last bigram is padded with an empty token."""
    tokens = split_on_spaces(regexp_replace("text", _MARKUP, " $0 "))
    tokenized = select_without_inlining(texts, carry, {"tokens": tokens})
    next_tokens = F.slice("tokens", 2, size("tokens"))
    zipped = arrays_zip(col("tokens").alias("token"), next_tokens.alias("following"))
    bigrams = tokenized.select(*carry, inline(zipped))
    hashes = [xxhash64("token"), xxhash64("token", coalesce("following", lit("")))]
    bucket_ids = array(*(pmod(value, lit(buckets)) for value in hashes))
    return bigrams.select(*carry, explode(bucket_ids).alias("bucket"))
