"""Batched subword segmentation with the Viterbi algorithm, vectorised in NumPy.

The lattice is built by looking up rolling hashes of all substrings in the sorted piece keys. Words
are then sorted by length, and step t processes all words of length >= t at once: a single argmax
over the pieces ending at that position gives each word's backpointer.

A unigram model selects the path with the highest total score. A BPE model's scores are merge
priorities instead, and its segmentation is the unique path on which no adjacent pieces would merge
across their boundary. Masking all other transitions makes the same search exact for both models.
"""

from collections.abc import Mapping

import numpy as np

from cardsift.llm import arrays

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SENTINEL_CODE_POINT = 0x110000
# Penalty for an unknown character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0


class Segmenter:
    """Unigram and BPE segmenter. `pieces` maps each regular piece to its id and score."""

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], unknown_id: int, merges: bool
    ):
        self._unknown_id = unknown_id
        self._merges = merges
        self._longest = max(map(len, pieces))
        # The last entry is a sentinel for missing pieces, which have id -1.
        table_size = 2 + max(unknown_id, *(piece_id for piece_id, _ in pieces.values()))
        self._scores = np.full(table_size, -np.inf)
        # Per piece and merge step: the priority of the next merge, and the lengths of the first
        # and last parts.
        self._next = np.full((table_size, self._longest), -np.inf, np.float32)
        self._first, self._last = np.ones((2, table_size, self._longest), np.int16)

        ids_by_key = {}
        for piece, (piece_id, score) in pieces.items():
            if merges and not self._record_merges(piece, pieces):
                continue
            key = 0
            for character in piece:
                key = (key + ord(character) + 1) * _HASH_MULTIPLIER % (1 << 64)
                ids_by_key.setdefault(key, -1)
            ids_by_key[key], self._scores[piece_id] = piece_id, score
        self._scores[unknown_id] = (
            min(score for _, score in pieces.values()) - _UNKNOWN_PENALTY
        )
        self._keys = np.array(sorted(ids_by_key), np.uint64)
        self._ids = np.array([ids_by_key[key] for key in self._keys.tolist()], np.int32)

    def _record_merges(
        self, piece: str, pieces: Mapping[str, tuple[int, float]]
    ) -> bool:
        """Record the BPE merges of a piece's characters and return whether they yield the piece."""
        piece_id, parts = pieces[piece][0], list(piece)
        for step in range(len(piece)):
            self._first[piece_id, step], self._last[piece_id, step] = len(
                parts[0]
            ), len(parts[-1])
            pairs = enumerate(map(str.__add__, parts, parts[1:]))
            candidates = [
                (pieces[pair][1], -index) for index, pair in pairs if pair in pieces
            ]
            if not candidates:
                break
            self._next[piece_id, step], neg_index = max(candidates)
            parts[-neg_index : 2 - neg_index] = [
                parts[-neg_index] + parts[1 - neg_index]
            ]
        return len(parts) == 1

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece ids, the last code point of each piece, and per-word offsets.

        An unknown piece is always a single character.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # Each word has one position at its start and one after each character.
        starts = arrays.sizes_to_offsets(lengths + 1)
        code_points = np.full(starts[-1] + 1, _SENTINEL_CODE_POINT, np.uint64)
        positions = arrays.concat_ranges(starts[:-1] + 1, lengths)
        code_points[positions] = np.frombuffer(
            "".join(words).encode("utf-32-le"), "<u4"
        )
        lattice = self._lattice(code_points, positions)

        order = np.argsort(lengths)
        sorted_starts = starts[order]
        lengths = lengths[order]
        best = np.zeros(len(code_points))
        backpointers = np.zeros(len(code_points), np.int64)
        for step in range(1, lengths.max(initial=0) + 1):
            ends = sorted_starts[np.searchsorted(lengths, step) :] + step
            # Order candidates longest first, so that argmax breaks ties in favour of the longest.
            sizes = np.arange(min(step, self._longest), 0, -1)
            candidates = lattice[ends, sizes[0] : 0 : -1]
            origins = ends[:, None] - sizes
            totals = best[origins] + self._scores[candidates]
            if self._merges:
                inner = np.nonzero((candidates >= 0) & (sizes < step))
                boundaries = origins[inner]
                left = lattice[boundaries, backpointers[boundaries]]
                right = candidates[inner]
                totals[inner] -= np.where(
                    self._fuse(left, right, boundaries, lattice), np.inf, 0
                )
            best_idx = totals.argmax(axis=1)
            best[ends], backpointers[ends] = (
                totals[np.arange(len(ends)), best_idx],
                sizes[best_idx],
            )

        on_path = np.zeros(len(code_points), bool)
        ends = sorted_starts + lengths
        while len(ends := ends[backpointers[ends] > 0]):
            on_path[ends] = True
            ends = ends - backpointers[ends]
        ends = np.flatnonzero(on_path)
        return (
            lattice[ends, backpointers[ends]],
            code_points[ends],
            np.searchsorted(ends, starts),
        )

    def _lattice(self, code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Build a table of piece ids indexed by end position and length, with -1 for no match.

        The keys include all piece prefixes, so a substring is pruned once it matches no prefix.
        """
        lattice = np.full((len(code_points), self._longest + 2), -1, np.int32)
        ends = positions
        keys = np.zeros(len(positions), np.uint64)
        for size in range(1, self._longest + 1):
            keys = (keys + code_points[ends] + np.uint64(1)) * np.uint64(
                _HASH_MULTIPLIER
            )
            key_indices = arrays.find_sorted(self._keys, keys)
            matched = np.flatnonzero(key_indices >= 0)
            lattice[ends[matched], size] = self._ids[key_indices[matched]]
            ends, keys = ends[matched] + 1, keys[matched]
        lattice[positions[lattice[positions, 1] < 0], 1] = self._unknown_id
        return lattice

    def _fuse(
        self,
        left: np.ndarray,
        right: np.ndarray,
        boundaries: np.ndarray,
        lattice: np.ndarray,
    ) -> np.ndarray:
        """Return whether BPE would merge across each boundary before completing both pieces.

        Replays the recorded merges of both pieces in priority order. Ties go to the leftmost merge.
        """
        merged = np.zeros(len(boundaries), bool)
        pending = np.arange(len(boundaries))
        left, right = (side.astype(np.int64) * self._longest for side in (left, right))
        while len(pending):
            left_priority = self._next.take(left)
            right_priority = self._next.take(right)
            right_size = self._first.take(right)
            size = np.minimum(self._last.take(left) + right_size, self._longest + 1)
            cross_priority = self._scores[lattice[boundaries + right_size, size]]
            crosses = (cross_priority > left_priority) & (
                cross_priority >= right_priority
            )
            merged[pending[crosses]] = True
            active = np.flatnonzero(
                ~crosses & (np.maximum(left_priority, right_priority) > -np.inf)
            )
            left_first = left_priority >= right_priority
            left, right = (left + left_first)[active], (right + ~left_first)[active]
            boundaries = boundaries[active]
            pending = pending[active]
        return merged
