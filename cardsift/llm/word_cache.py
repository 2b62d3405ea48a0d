"""Fixed-size cache of token ids, to avoid tokenising repeated words."""

from collections.abc import Callable

import numpy as np

from cardsift.llm import arrays

# Maps words to their concatenated token ids and the number of ids per word.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class WordCache:
    """Direct-mapped cache keyed by 64-bit word hash. A slot collision evicts the existing entry.

    With the default settings, a full cache uses about 100 MB.
    """

    def __init__(self, encode: Encoder, slot_bits: int = 22, pool_ids: int = 1 << 23):
        self._encode = encode
        self._shift = np.uint64(64 - slot_bits)
        self._pool_ids = pool_ids
        self._slots = np.zeros(
            1 << slot_bits, [("key", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self._pool = np.empty(pool_ids, np.int32)
        self._used = 0

    def ids(self, words: arrays.Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words and their per-text offsets."""
        if self._used > self._pool_ids:
            self._slots["key"], self._used = 0, 0
        hashes = words.hashes()
        entries = self._slots.take(self._slot_of(hashes))
        misses = np.flatnonzero(entries["key"] != hashes)
        if len(misses):
            keys, codes = arrays.factorize(hashes[misses])
            uncached_words = words.strings(
                misses[arrays.representative_indices(codes, len(keys))]
            )
            entries[misses] = self._admit(keys, uncached_words)[codes]
        ids = self._pool.take(arrays.concat_ranges(entries["start"], entries["size"]))
        return ids, arrays.sizes_to_offsets(entries["size"])[words.offsets]

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def _admit(self, keys: np.ndarray, words: list[str]) -> np.ndarray:
        ids, sizes = self._encode(words)
        entries = np.empty(len(keys), self._slots.dtype)
        entries["key"], entries["size"] = keys, sizes
        entries["start"] = self._used + arrays.sizes_to_offsets(sizes)[:-1]
        if self._used + len(ids) > len(self._pool):
            self._pool = np.concatenate([self._pool[: self._used], ids], dtype=np.int32)
        else:
            self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._slots[self._slot_of(keys)] = entries
        return entries
