"""Toxicity scoring with a bidirectional GRU and attention pooling, trained in NumPy.

Each word is represented by the sum of its word and character n-gram embeddings. The network scores
overlapping windows of words, and a text's score is the maximum over its windows. Labels are
document-level, so training backpropagates through each example's highest-scoring window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsift.llm import arrays, examples, recurrent, tasks, word_features

THRESHOLD = 0.7
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters. The training set is capped at `max_examples` labelled
    texts and `max_example_bytes` in total; nothing else depends on corpus size."""

    max_examples: int = 8_000
    max_example_bytes: int = 20 << 20
    features: int = 4_096
    embedding: int = 8
    hidden: int = 12
    window: int = 32
    stride: int = 24
    steps: int = 150
    batch: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. Its size is fixed by its settings, on the order of 100 KB by default."""

    settings: ToxicitySettings
    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: recurrent.Weights

    def scores(self, texts: pa.Array) -> tasks.Columns:
        """Return each text's probability, window count and top-scoring window's word offset."""
        words = word_features.tokenize_words(texts)
        word_idx, feature_idx = word_features.lookup_features(
            words.distinct, self.vocabulary
        )
        vectors = _word_vectors(
            self.embeddings, word_idx, feature_idx, len(words.distinct.sizes)
        )
        windows, offsets = _build_windows(words.codes, words.offsets, self.settings)
        logits = _compute_logits(self.weights, vectors, windows)
        top_idx = _argmax_per_text(logits, offsets)
        probabilities = recurrent.sigmoid(logits[top_idx].astype(np.float64))
        return [
            probabilities,
            np.diff(offsets),
            (top_idx - offsets[:-1]) * self.settings.stride,
        ]


def train(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the documents whose `toxic` value in `labels` is 0 or 1.

    If either class is missing, the model predicts the smoothed toxic class prior for every text.
    """
    limits = settings.max_examples, settings.max_example_bytes
    model = fit(*examples.sample(docs, labels, "toxic", *limits), settings)
    pa.default_memory_pool().release_unused()
    return model


def score(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row of `docs` for toxicity, including rows with a duplicate or null id.

    Returns the `carry` columns plus `score` (toxicity probability), `predicted` (1 if `score` is at
    least `threshold`), `n_windows` and `worst_window_start` (word offset of the highest-scoring
    window). Every window is scored, and text is the only model input. Null or empty text counts as
    a single empty window.
    """
    added_schema = "score double, n_windows long, worst_window_start long"
    scored_df = tasks.map_texts(
        docs, model.scores, added_schema, carry, 2 * tasks.CHUNK_BYTES
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        *carry, "score", predicted, "n_windows", "worst_window_start"
    )


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on class-balanced batches, then correct the output bias for the class prior."""
    rng = np.random.default_rng(settings.seed)
    words = word_features.tokenize_words_chunked(texts)
    vocabulary, feature_scores = word_features.choose_vocabulary(
        words, is_toxic, settings.features
    )
    # A few hundred labels are too few to learn rare words by gradient descent alone, so initialise
    # the first embedding dimension with the count-based feature scores.
    embeddings = rng.normal(0, 0.005, (len(vocabulary), settings.embedding)).astype(
        np.float32
    )
    embeddings[:, 0] = feature_scores
    weights = recurrent.initial_weights(settings.embedding, settings.hidden, rng)
    model = ToxicityModel(settings, vocabulary, embeddings, weights)

    class_indices = np.flatnonzero(is_toxic), np.flatnonzero(~is_toxic)
    if all(map(len, class_indices)):
        _run_gradient_descent(model, words, class_indices, rng)
    else:
        weights["heads"][1] = 0
    weights["offset"] += np.log(
        (len(class_indices[0]) + 1) / (len(class_indices[1]) + 1)
    )
    return model


def _run_gradient_descent(
    model: ToxicityModel,
    words: word_features.Words,
    class_indices: tuple[np.ndarray, np.ndarray],
    rng: np.random.Generator,
) -> None:
    settings = model.settings
    n_per_class = model.settings.batch // 2
    all_word_idx, all_feature_idx = word_features.lookup_features(
        words.distinct, model.vocabulary
    )
    all_feature_idx = all_feature_idx[np.argsort(all_word_idx, kind="stable")]
    feature_counts = np.bincount(all_word_idx, minlength=len(words.distinct.sizes))
    feature_starts = arrays.sizes_to_offsets(feature_counts)
    lengths = np.diff(words.offsets)
    targets = np.repeat(np.float32([1, 0]), n_per_class)
    optimiser = recurrent.Adam(model.weights)

    for step in range(settings.steps):
        batch = np.concatenate(
            [rng.choice(indices, n_per_class) for indices in class_indices]
        )
        tokens = words.codes[arrays.concat_ranges(words.offsets[batch], lengths[batch])]
        uniques, codes = arrays.factorize(tokens)
        word_idx = np.repeat(np.arange(len(uniques)), feature_counts[uniques])
        feature_idx = all_feature_idx[
            arrays.concat_ranges(feature_starts[uniques], feature_counts[uniques])
        ]
        vectors = _word_vectors(model.embeddings, word_idx, feature_idx, len(uniques))
        windows, offsets = _build_windows(
            codes, arrays.sizes_to_offsets(lengths[batch]), settings
        )
        top_windows = windows[
            :,
            _argmax_per_text(_compute_logits(model.weights, vectors, windows), offsets),
        ]

        forward = recurrent.ForwardPass(
            model.weights,
            vectors[top_windows],
            _attention_mask(top_windows),
            training=True,
        )
        d_logits = (recurrent.sigmoid(forward.logits) - targets) / len(targets)
        d_weights, d_inputs = forward.gradients(d_logits)
        d_vectors = _scatter_add(
            top_windows[top_windows >= 0], d_inputs[top_windows >= 0].T, len(vectors)
        )
        d_sums = d_vectors * (1 - vectors**2)
        d_embeddings = _scatter_add(
            feature_idx, d_sums.T[:, word_idx], len(model.embeddings)
        )

        lr_decay = min(1, 2 - 2 * step / settings.steps)
        optimiser.step(d_weights, settings.rate * lr_decay)
        model.embeddings[:] -= settings.embedding_rate * lr_decay * d_embeddings


def _scatter_add(
    row_idx: np.ndarray, components: Sequence[np.ndarray], n_rows: int
) -> np.ndarray:
    """Sum vectors into `n_rows` rows by `row_idx`. `components` has one array per dimension."""
    sums = [np.bincount(row_idx, component, n_rows) for component in components]
    return np.stack(sums, axis=1).astype(np.float32)


def _word_vectors(
    embeddings: np.ndarray, word_idx: np.ndarray, feature_idx: np.ndarray, n_words: int
) -> np.ndarray:
    """Return each word's input vector, followed by a zero vector for padding."""
    return np.tanh(
        _scatter_add(
            word_idx, [column[feature_idx] for column in embeddings.T], n_words + 1
        )
    )


def _build_windows(
    codes: np.ndarray, offsets: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return word codes of shape (step, window), padded with -1, and per-text window offsets."""
    overflow = np.maximum(np.diff(offsets) - settings.window, 0)
    counts = 1 + (overflow + settings.stride - 1) // settings.stride
    window_idx = arrays.concat_ranges(np.zeros_like(counts), counts)
    starts = np.repeat(offsets[:-1], counts) + window_idx * settings.stride
    positions = starts + np.arange(settings.window)[:, None]
    positions[positions >= np.repeat(offsets[1:], counts)] = -1
    return np.append(codes, -1)[positions], arrays.sizes_to_offsets(counts)


def _attention_mask(windows: np.ndarray) -> np.ndarray:
    mask = windows >= 0
    mask[0] = True
    return mask


def _compute_logits(
    weights: recurrent.Weights, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    batches = np.split(
        windows, range(_WINDOW_BATCH_SIZE, windows.shape[1], _WINDOW_BATCH_SIZE), axis=1
    )
    passes = (
        recurrent.ForwardPass(
            weights, vectors.take(batch, axis=0), _attention_mask(batch)
        )
        for batch in batches
    )
    return np.concatenate([forward.logits for forward in passes])


def _argmax_per_text(logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of each text's highest-logit window, taking the first on ties."""
    return np.lexsort((-logits, arrays.offsets_to_row_indices(offsets)))[offsets[:-1]]
