"""An adaptive, context-mixing range coder for one block of token ids.

The coding range is divided among three predictors. Orders 2 and 1 predict the id that last followed
the same two-id or one-id context. Order 0 divides its subrange by the id frequencies seen so far.
Mixing weights are learned from each order's hit rate, conditioned on the two predictions' hit
streaks and whether they agree. An id is coded in the subrange of the highest order predicting it.

A block is split into lanes. Each lane has its own coder, but all share one model and advance in
lockstep, so each step codes thousands of ids in a few vectorized operations. The model is reset for
each block and uses only integer arithmetic, so decoding is deterministic across machines.
"""

import numpy as np

from cardsift.llm import arrays

_SHARE_BITS, _COUNT_BITS = 9, 19
_PRECISION_BITS = _SHARE_BITS + _COUNT_BITS
MAX_ALPHABET = 1 << (_COUNT_BITS - 1)
# A lane's range has up to 62 bits. Below 30 bits, it is renormalized by emitting a 32-bit word.
_KEPT_BITS, _WORD_BITS = 30, 32
_LANE_IDS, _MAX_LANES = 512, 4096
# Hash table size and odd hash multiplier for order-2 contexts (pairs of ids).
_PAIR_SLOTS, _PAIR_FACTOR = 1 << 17, 40_503
# Mixing contexts: two hit streaks (0 to 3 each) and whether the predictions agree.
_NUM_CONTEXTS = 4 * 4 * 2
_MODEL_UPDATE_INTERVAL = 64


class _Model:
    """Adaptive model whose state is identical in the encoder and decoder before each step."""

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._alphabet = alphabet_size
        # Order-1 entries, then order-2. Each packs an id with its hit streak in the low two bits.
        self._successors = np.zeros(alphabet_size + _PAIR_SLOTS, np.int32)
        self._contexts = np.repeat([[alphabet_size], [0]], n_lanes, axis=1)
        self._counts = np.zeros(alphabet_size, np.int64)
        self._wins = np.ones((_NUM_CONTEXTS, 3), np.int64)
        self._step, self._recent = 0, []
        self._apportion()

    def predict(self) -> np.ndarray:
        """Set the order-2 and order-1 `guesses` and return each lane's first subrange index."""
        entries = self._successors.take(self._contexts)
        self.guesses, self._hits = entries >> 2, entries & 3
        agree = self.guesses[0] == self.guesses[1]
        return (3 * (8 * self._hits[0] + 2 * self._hits[1] + agree)).astype(np.int64)

    def interval(
        self, subranges: np.ndarray, is_order0: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each coding interval's start and size. A predicted id gets its whole subrange."""
        weights = self.weights.take(subranges)
        symbols = ((ids + 1) * is_order0).astype(np.int64)
        start = self.bases.take(subranges) + weights * self._starts.take(symbols)
        return start, weights * self._sizes.take(symbols)

    def ids_at(self, cum_freqs: np.ndarray) -> np.ndarray:
        """Map cumulative frequencies in the order-0 subrange to token ids."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(self._alphabet, dtype=np.int32), self._sizes[1:]
            )
        return self._owners.take(cum_freqs, mode="clip")

    def learn(self, subranges: np.ndarray, ids: np.ndarray) -> None:
        hits = np.minimum(self._hits + 1, 3) * (self.guesses == ids)
        # When several lanes write to the same context, the last write wins.
        self._successors[self._contexts.ravel()] = (hits + (ids << 2)).ravel()
        pair_hashes = (self._contexts[1] * _PAIR_FACTOR + ids) & (_PAIR_SLOTS - 1)
        self._contexts[0], self._contexts[1] = self._alphabet + pair_hashes, ids
        self._recent.append((subranges, ids))
        self._step += 1
        if self._step.bit_count() == 1 or self._step % _MODEL_UPDATE_INTERVAL == 0:
            subranges, ids = map(np.concatenate, zip(*self._recent))
            self._wins += np.bincount(subranges, minlength=self._wins.size).reshape(
                self._wins.shape
            )
            self._counts += np.bincount(ids, minlength=self._alphabet)
            self._recent = []
            self._apportion()

    def _apportion(self) -> None:
        """Quantize counts to integer frequencies, giving every order and id a nonzero interval."""
        weights = 1 + self._wins * ((1 << _SHARE_BITS) - 3) // self._wins.sum(
            axis=1, keepdims=True
        )
        self.weights = weights.ravel()
        self.bases = (np.cumsum(weights, axis=1) - weights).ravel() << _COUNT_BITS
        # Estimate the probability of unseen ids from the rate at which new ids have appeared.
        n_seen = int(self._counts.sum())
        n_novel = 1 + np.count_nonzero(self._counts)
        total = 1 << _COUNT_BITS
        min_size = max(total * n_novel // ((n_seen + n_novel) * self._alphabet), 1)
        scale = ((total - min_size * self._alphabet) << 32) // max(n_seen, 1)
        sizes = min_size + (self._counts * scale >> 32)
        self._sizes = np.concatenate([[total], sizes])
        self._starts = np.concatenate([[0], arrays.sizes_to_offsets(sizes)[:-1]])
        self._owners = None


def _shape(count: int) -> tuple[int, int]:
    """Return the number of lanes and steps needed for `count` ids."""
    n_lanes = min(1 + count // _LANE_IDS, _MAX_LANES)
    return n_lanes, -(-count // n_lanes)


def encode(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Encode `ids` as per-lane word counts followed by the words, all little-endian uint32."""
    if (
        not 0
        <= ids.min(initial=0)
        <= ids.max(initial=0)
        < alphabet_size
        <= MAX_ALPHABET
    ):
        raise ValueError(
            f"ids must lie below the alphabet's size, of at most {MAX_ALPHABET}"
        )
    n_lanes, n_steps = _shape(len(ids))
    padded = np.pad(ids.astype(np.int32), (0, n_lanes * n_steps - len(ids)))
    model = _Model(alphabet_size, n_lanes)
    low, width = np.zeros(n_lanes, np.int64), np.full(
        n_lanes, 1 << (_KEPT_BITS + _WORD_BITS)
    )
    words = np.empty(n_lanes * (n_steps + 2), np.int64)
    starts = np.arange(n_lanes) * (n_steps + 2)
    ends = starts.copy()

    def shift_out(lanes: np.ndarray) -> None:
        value, end = low.take(lanes), ends.take(lanes)
        words[end], ends[lanes] = value >> _KEPT_BITS, end + 1
        low[lanes] = (value & ((1 << _KEPT_BITS) - 1)) << _WORD_BITS

    for step_ids in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        subranges = model.predict()
        missed = model.guesses != step_ids
        is_order0 = missed[0] & missed[1]
        subranges += missed[0]
        subranges += is_order0
        start, size = model.interval(subranges, is_order0, step_ids)
        width >>= _PRECISION_BITS
        low += width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < 1 << _KEPT_BITS)
        shift_out(renorm_lanes)
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(subranges, step_ids)

    for _ in range(2):
        shift_out(np.arange(n_lanes))
    stream = words[arrays.concat_ranges(starts, ends - starts)]
    # Propagate the deferred carries. The first word of a lane never overflows.
    while len(carry_indexes := np.flatnonzero(stream >> _WORD_BITS)):
        stream[carry_indexes] -= 1 << _WORD_BITS
        stream[carry_indexes - 1] += 1
    return np.concatenate([ends - starts, stream]).astype("<u4").tobytes()


def decode(encoded: bytes | memoryview, count: int, alphabet_size: int) -> np.ndarray:
    """Decode `count` token ids from the output of `encode`."""
    n_lanes, n_steps = _shape(count)
    lengths, stream = np.split(
        np.frombuffer(encoded, "<u4").astype(np.int64), [n_lanes]
    )
    starts = arrays.sizes_to_offsets(lengths)[:-1]
    # The decoder looks 62 bits ahead, so each read spans two words.
    shift = _WORD_BITS - _KEPT_BITS
    lookahead = (stream[:-1] << _KEPT_BITS) | (stream[1:] >> shift)
    offset, cursors = lookahead[starts], starts + 1
    lookahead = lookahead.astype(np.uint32)
    model = _Model(alphabet_size, n_lanes)
    width = np.full(n_lanes, 1 << (_KEPT_BITS + _WORD_BITS))
    ids = np.empty((n_steps, n_lanes), np.int32)

    for step_ids in ids:
        subranges = model.predict()
        width >>= _PRECISION_BITS
        code_value = (offset.view(np.uint64) // width.view(np.uint64)).view(np.int64)
        missed_order2 = code_value >= model.bases[1:].take(subranges)
        is_order0 = code_value >= model.bases[2:].take(subranges)
        subranges += missed_order2
        subranges += is_order0
        # Both operands have fewer than 30 bits, so the integer part of the float quotient is exact.
        cum_freqs = (
            (code_value - model.bases.take(subranges)) / model.weights.take(subranges)
        ).astype(np.int64)
        predicted = model.guesses[0] + missed_order2 * (
            model.guesses[1] - model.guesses[0]
        )
        np.add(
            predicted, is_order0 * (model.ids_at(cum_freqs) - predicted), out=step_ids
        )
        start, size = model.interval(subranges, is_order0, step_ids)
        offset -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < 1 << _KEPT_BITS)
        cursor = cursors.take(renorm_lanes)
        offset[renorm_lanes] = (
            offset.take(renorm_lanes) << _WORD_BITS
        ) | lookahead.take(cursor)
        cursors[renorm_lanes] = cursor + 1
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(subranges, step_ids)
    return ids.T.ravel()[:count]
