"""Score texts with byte-level prediction by partial matching (PPM) and a word unigram baseline.

The model is a trie of the byte n-grams of up to `order + 1` symbols in the training texts. Each
byte is predicted from its longest context. If it was never seen in that context, the model codes an
escape (method C: one count per distinct symbol) and backs off to the next shorter context,
excluding the symbols seen in the longer one. The final fallback is a uniform distribution.

The trie is stored as a DataFrame with one row per node, so it need not fit in memory. A node's
`key` packs its symbols with the most recent in the lowest bits: shifting gives its parent and
masking gives its suffixes. Baseline word counts are stored in the same table under negative keys,
so both models are computed in a single pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, shiftright, struct

from cardsift.llm import arrays, tasks
from cardsift.llm.lookups import Lookup, map_with_lookup
from cardsift.sources.scratch import materialize, temporary_folder

# Byte b maps to symbol b + 1. The end symbol is predicted; the start symbol is only context.
_BITS, _END, _START = 9, 257, 258
_ALPHABET = 257
MAX_ORDER = 6
_SIGN_BIT = np.int64(-(1 << 63))
_END_OF_WORDS = _SIGN_BIT


@dataclass(frozen=True)
class LanguageModel:
    """A trained PPM model and its unigram baseline.

    Each row of `nodes` holds an n-gram's `count` and its statistics as a context: `total` and
    `distinct` count the symbols that follow it, and `excluded` is the total count of those symbols
    in the next shorter context, which is subtracted on backoff.
    """

    nodes: DataFrame
    order: int
    train_tokens: int
    distinct_tokens: int


def train(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train a model by counting the byte n-grams and words in `docs`.

    Rows are not deduplicated. Empty input produces a uniform model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_keys(texts: pa.Array) -> tasks.Columns:
        keys = np.concatenate([_ngram_keys(texts, order)[0], _tokens(texts)[0]])
        return np.unique(keys, return_counts=True)

    partial_counts = tasks.map_texts(docs, count_keys, "key long, count long", carry=())
    with temporary_folder(docs.sparkSession) as folder:
        counts = materialize(_sum_by_key(partial_counts), folder)
        suffixes = [col("key").bitwiseAND(_mask(size)) for size in range(order + 2)]
        levels = [
            struct(key.alias("key"), backoff_key.alias("shorter"))
            for backoff_key, key in zip(suffixes, suffixes[1:])
        ]
        ngrams = counts.filter("key >= 0").select(inline(array(*levels)), "count")
        ngrams = materialize(_sum_by_key(ngrams, "shorter"), folder)
        node_stats = counts.filter("key < 0").unionByName(ngrams.drop("shorter"))
        node_stats = node_stats.unionByName(_contexts(ngrams), allowMissingColumns=True)
        nodes = materialize(_sum_by_key(node_stats.fillna(0)))
    total_tokens, distinct_tokens = (
        nodes.filter("key < 0").agg(F.sum("count"), F.count("*")).first()
    )
    return LanguageModel(nodes, order, total_tokens or 0, distinct_tokens)


def score(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score every row of `docs`, including rows with duplicate or null ids.

    Returns the passthrough columns in `carry`, plus:

    - `score`: the PPM log10 probability of the text's bytes and end symbol. Null and empty texts
      consist of the end symbol only.
    - `bits_per_byte`: the average code length of those symbols.
    - `n_tokens`: the number of whitespace-separated words, plus one end token.
    - `n_known`: the number of those tokens seen in training. Words are compared by 63-bit hash
      after lowercasing A-Z.
    - `base_score`: the unigram log10 probability of the tokens, with add-0.5 smoothing.
    """
    order = model.order
    smoothed_total = model.train_tokens + 0.5 * (model.distinct_tokens + 1)

    def get_lookup_keys(texts: pa.Array) -> np.ndarray:
        ngrams = arrays.factorize(_ngram_keys(texts, order)[0])[0]
        suffixes = np.concatenate(
            [ngrams & _mask(size) for size in range(1, order + 2)]
        )
        return np.concatenate([suffixes, suffixes >> _BITS, _tokens(texts)[0]])

    def compute_scores(texts: pa.Array, nodes: Lookup) -> tasks.Columns:
        tokens, token_offsets = _tokens(texts)
        words, word_codes = arrays.factorize(tokens)
        counts = nodes.get(words, "count")[0][word_codes]
        ngrams, offsets = _ngram_keys(texts, order)
        ngrams, codes = arrays.factorize(ngrams)
        scores = arrays.segment_sums(
            _log_probabilities(ngrams, nodes, order)[codes], offsets
        )
        return [
            np.diff(token_offsets),
            arrays.segment_sums(counts > 0, token_offsets),
            arrays.segment_sums(
                np.log10((counts + 0.5) / smoothed_total), token_offsets
            ),
            scores,
            -scores * np.log2(10) / np.diff(offsets),
        ]

    added_schema = "n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    return map_with_lookup(
        docs, model.nodes, get_lookup_keys, compute_scores, added_schema, carry
    )


def _mask(n_symbols: int) -> int:
    return (1 << _BITS * n_symbols) - 1


def _sum_by_key(df: DataFrame, *extra_keys: str) -> DataFrame:
    keys = ["key", *extra_keys]
    return df.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in df.columns if c not in keys)
    )


def _contexts(ngrams: DataFrame) -> DataFrame:
    """Aggregate next-symbol statistics for each context.

    Skew is bounded: no join or grouping key has more than 258 rows.
    """
    backoff_counts = ngrams.select(
        col("key").alias("shorter"), col("count").alias("shorter_count")
    )
    return (
        ngrams.join(backoff_counts, "shorter", "left")
        .groupBy(shiftright("key", _BITS).alias("key"))
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("distinct"),
            F.sum("shorter_count").alias("excluded"),
        )
    )


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed key for each symbol and its longest context, plus per-text offsets."""
    data, offsets = arrays.utf8_buffers(texts)
    padding = np.tile([_END] + [_START] * order, len(offsets))
    symbols = np.insert(
        data.astype(np.int16) + 1, np.repeat(offsets, order + 1), padding
    )[1:]
    keys = np.zeros(len(symbols) - order, np.int64)
    for shift in range(order + 1):
        keys <<= _BITS
        keys |= symbols[shift : shift + len(keys)]
    return keys[symbols[order:] != _START], offsets + np.arange(len(offsets))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a key for each word and end-of-text token, plus per-text offsets."""
    words = arrays.split_words(pc.ascii_lower(texts))
    keys = np.insert(
        words.hashes().view(np.int64) | _SIGN_BIT, words.offsets[1:], _END_OF_WORDS
    )
    return keys, words.offsets + np.arange(len(words.offsets))


def _log_probabilities(ngrams: np.ndarray, nodes: Lookup, order: int) -> np.ndarray:
    """Return the log10 probability of each n-gram's last symbol, including escapes."""
    log_probs = np.zeros(len(ngrams))
    pending = np.argsort(ngrams)
    n_excluded = excluded_mass = np.zeros(len(ngrams), np.int64)
    for size in range(order + 1, 0, -1):
        suffixes = ngrams[pending] & _mask(size)
        (count,) = nodes.get(suffixes, "count")
        total, distinct, excluded = nodes.get(
            suffixes >> _BITS, "total", "distinct", "excluded"
        )
        escape_count = np.where(distinct < _ALPHABET, distinct - n_excluded, 0)
        denominator = total - excluded_mass + escape_count
        # Back off without a penalty if the context is unseen or all its symbols are excluded.
        numerator = np.where(count > 0, count, escape_count)
        log_probs[pending] += np.log10(
            np.maximum(numerator, 1) / np.maximum(denominator, 1)
        )
        is_unseen = count == 0
        pending = pending[is_unseen]
        n_excluded = distinct[is_unseen]
        excluded_mass = excluded[is_unseen]
    log_probs[pending] -= np.log10(_ALPHABET - n_excluded)
    return log_probs
