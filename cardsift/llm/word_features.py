"""Whole-word and character n-gram features for the toxicity network.

Embeddings are limited to a bounded vocabulary: features that are predictive of the label, plus
the most frequent features, which provide context.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsift.llm import arrays, tasks

# Sizes in UTF-8 bytes. Words are padded with boundary bytes to distinguish prefixes and suffixes.
_WHOLE_WORD = 0
_NGRAM_SIZES = (_WHOLE_WORD, 4, 5, 6, 7, 8)
_BOUNDARY_BYTE = 0x20
_WORD_BATCH_SIZE = 1 << 15
# Priors: the fraction of a toxic word's occurrences that are in clean texts, and the fraction of
# toxic words among all words and among words with a toxicity marker, such as an offensive stem.
_NOISE_RATE = 0.01
_TOXIC_WORDS, _TOXIC_MARKED_WORDS = 0.001, 0.7
# The log-odds threshold for an n-gram to be a marker, and the number of top suspect words per text.
_MARKER_EVIDENCE = 9.0
_TOP_SUSPECT_WORDS = 5


class Words(NamedTuple):
    """Dictionary-encoded texts: the `distinct` words, and the `codes` that index into them."""

    distinct: arrays.Spans
    codes: np.ndarray
    offsets: np.ndarray


def tokenize_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them into runs of letters, digits and non-ASCII characters."""
    data, offsets = arrays.utf8_buffers(pc.utf8_lower(texts))
    in_word = (
        ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
        | (data >= 0x80)
    )
    return _factorize_words(arrays.find_runs(data, offsets, in_word))


def tokenize_words_chunked(texts: pa.Array) -> Words:
    """Run `tokenize_words` in chunks and merge the results, to reduce peak memory."""
    chunks = tasks.iter_chunks([pa.record_batch({"text": texts})])
    parts = [tokenize_words(chunk["text"]) for chunk in chunks]
    if not parts:
        return tokenize_words(texts)
    sizes = np.concatenate([part.distinct.sizes for part in parts])
    data = np.concatenate([part.distinct.data for part in parts])
    bounds = arrays.sizes_to_offsets(sizes)
    part_offsets = arrays.sizes_to_offsets([len(part.distinct.sizes) for part in parts])
    merged = _factorize_words(arrays.Spans(data, bounds[:-1], sizes, part_offsets))
    codes = [
        merged.codes[offset + part.codes] for offset, part in zip(part_offsets, parts)
    ]
    lengths = np.concatenate([np.diff(part.offsets) for part in parts])
    return Words(
        merged.distinct, np.concatenate(codes), arrays.sizes_to_offsets(lengths)
    )


def _factorize_words(words: arrays.Spans) -> Words:
    hashes, codes = arrays.factorize(words.hashes())
    indices = arrays.representative_indices(codes, len(hashes))
    sizes = words.sizes[indices]
    data = words.data[arrays.concat_ranges(words.starts[indices], sizes)]
    starts = arrays.sizes_to_offsets(sizes)
    distinct = arrays.Spans(data, starts[:-1], sizes, np.array([0, len(indices)]))
    return Words(distinct, codes.astype(np.int32), words.offsets)


def _iter_feature_keys(
    words: arrays.Spans, ngram_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of feature keys and their word indices for one n-gram size."""
    padded = np.concatenate(
        [[_BOUNDARY_BYTE], words.data, [_BOUNDARY_BYTE] * 8],
        dtype=np.uint8,
        casting="unsafe",
    )
    byte_windows = np.ndarray(len(words.data) + 2, "<u8", padded, strides=(1,))
    for batch_start in range(0, len(words.sizes) + 1, _WORD_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
        starts = words.starts[batch]
        sizes = words.sizes[batch]
        word_ids = np.arange(batch_start, batch_start + len(sizes), dtype=np.int32)
        if ngram_size == _WHOLE_WORD:
            yield words._replace(starts=starts, sizes=sizes).hashes(), word_ids
            continue
        counts = np.maximum(sizes + 3 - ngram_size, 0)
        ngrams = byte_windows[arrays.concat_ranges(starts, counts)]
        bounds = arrays.sizes_to_offsets(counts[counts > 0])
        ngram_bytes = ngrams.view(np.uint8).reshape(-1, 8)
        ngram_bytes[bounds[:-1], 0] = ngram_bytes[bounds[1:] - 1, ngram_size - 1] = (
            _BOUNDARY_BYTE
        )
        yield arrays.mix64(ngrams & np.uint64((1 << 8 * ngram_size) - 1)), np.repeat(
            word_ids, counts
        )


def lookup_features(
    words: arrays.Spans, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and vocabulary index of each feature found in `vocabulary`."""
    word_ids, feature_ids = [], []
    for keys, batch_word_ids in (
        batch for size in _NGRAM_SIZES for batch in _iter_feature_keys(words, size)
    ):
        indices = (
            pc.index_in(pa.array(keys), pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(indices >= 0)
        word_ids.append(batch_word_ids[hits])
        feature_ids.append(indices[hits])
    return np.concatenate(word_ids), np.concatenate(feature_ids)


def choose_vocabulary(
    words: Words, is_toxic: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to `vocab_size` features and return their keys and evidence weights.

    A word is suspect if it contains a marker or occurs almost exclusively in toxic texts. Its
    feature weights sum to the smoothed fraction of its texts that are toxic, which is about 0.5
    for an unseen word with a marker. For all other words, the weights sum to zero.
    """
    num_words = len(words.distinct.sizes)
    codes, offsets = arrays.distinct_per_row(words.codes, words.offsets)
    doc_freq = np.bincount(codes, minlength=num_words)
    lengths = np.diff(offsets)
    codes = codes[np.repeat(is_toxic, lengths)]
    text_ids = arrays.offsets_to_row_indices(arrays.sizes_to_offsets(lengths[is_toxic]))
    toxic_doc_freq = np.bincount(codes, minlength=num_words)
    base_rate = (toxic_doc_freq.sum() + 1) / (doc_freq.sum() + 2)
    log_odds = toxic_doc_freq * np.log((1 - _NOISE_RATE) / base_rate)
    log_odds += (doc_freq - toxic_doc_freq) * np.log(_NOISE_RATE / (1 - base_rate))

    markers, frequent_keys = _select_features(
        words.distinct, log_odds, doc_freq, vocab_size
    )
    word_ids, marker_ids = lookup_features(words.distinct, markers)
    marker_counts = np.bincount(word_ids, minlength=num_words)
    marker_weights = (
        0.5 * np.bincount(marker_ids) / np.bincount(marker_ids, marker_counts[word_ids])
    )
    is_predictive = (log_odds > -np.log(_TOXIC_WORDS)) & _top_suspect_mask(
        codes, text_ids, log_odds
    )
    # Words seen in only one text rely on their markers, so training covers out-of-vocabulary words.
    suspects = np.flatnonzero((is_predictive | (marker_counts > 0)) & (doc_freq > 1))
    suspects = suspects[np.argsort(-doc_freq[suspects], kind="stable")]
    word_weights = (toxic_doc_freq + 0.5) / (doc_freq + 1)
    word_weights -= np.bincount(word_ids, marker_weights[marker_ids], num_words)

    keys = np.concatenate([markers, words.distinct.hashes()[suspects], frequent_keys])
    weights = np.concatenate(
        [marker_weights, word_weights[suspects], np.zeros(len(frequent_keys))]
    )
    selected = np.sort(np.unique(keys, return_index=True)[1])[:vocab_size]
    return keys[selected], weights[selected]


def _select_features(
    words: arrays.Spans, log_odds: np.ndarray, doc_freq: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strongest markers and most frequent features. A marker needs multiple words."""

    def log_likelihood(prior: float) -> np.ndarray:
        return np.logaddexp(np.log(prior) + log_odds, np.log(1 - prior))

    word_evidence = log_likelihood(_TOXIC_MARKED_WORDS) - log_likelihood(_TOXIC_WORDS)

    def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
        keys, group_ids = np.unique(keys, return_inverse=True)
        return [
            keys,
            *(np.bincount(group_ids, column).astype(np.float32) for column in columns),
        ]

    def select_candidates(ngram_size: int) -> list[np.ndarray]:
        parts = (
            sum_by_key(keys, word_evidence[ids], doc_freq[ids])
            for keys, ids in _iter_feature_keys(words, ngram_size)
        )
        columns = sum_by_key(*map(np.concatenate, zip(*parts)))
        top_indices = np.union1d(
            *(np.argsort(-metric, kind="stable")[:vocab_size] for metric in columns[1:])
        )
        return [column[top_indices] for column in columns]

    keys, evidence, frequency = map(
        np.concatenate, zip(*map(select_candidates, _NGRAM_SIZES))
    )
    num_markers = min(np.count_nonzero(evidence > _MARKER_EVIDENCE), vocab_size // 4)
    by_evidence, by_frequency = (
        np.argsort(-metric, kind="stable") for metric in (evidence, frequency)
    )
    return keys[by_evidence[:num_markers]], keys[by_frequency[:vocab_size]]


def _top_suspect_mask(
    codes: np.ndarray, text_ids: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that rank highest by log-odds in at least one toxic text.

    Other words may just co-occur with an insult in a heavily duplicated text.
    """
    order = np.lexsort((-log_odds[codes], text_ids))
    rank_in_text = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    return (
        np.bincount(
            codes[order][rank_in_text < _TOP_SUSPECT_WORDS], minlength=len(log_odds)
        )
        > 0
    )
