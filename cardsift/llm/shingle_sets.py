"""Task-local similarity join on shingle sets, using prefix filtering and exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsift.llm import arrays

Ragged = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their `width`-word shingles is at least `percent`.

    `orders` is the number of global shingle orderings used to filter candidates. The first is
    rarest-first and the rest are pseudo-random.
    """

    width: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100 or self.orders < 1:
            raise ValueError(f"not a valid similarity: {self}")

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingle hashes in ascending order."""
        hashes, offsets = arrays.shingles(
            arrays.split_words(pc.ascii_lower(texts)), self.width
        )
        return arrays.distinct_per_row(hashes.view(np.int64), offsets)

    def prefix_sizes(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix lengths that guarantee matching sets overlap under any global ordering."""
        return np.minimum(sizes * (100 - self.percent) // 100 + 1, sizes)

    def suffices(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_sizes - overlap)


def take_prefixes(sets: Ragged, counts: np.ndarray) -> Ragged:
    """Return the first `counts` values of each row."""
    values, offsets = sets
    return values[arrays.concat_ranges(offsets[:-1], counts)], arrays.sizes_to_offsets(
        counts
    )


def _get_row(ragged: Ragged, row: int) -> np.ndarray:
    values, offsets = ragged
    return values[offsets[row] : offsets[row + 1]]


def _shared(sorted_set: np.ndarray, other_sets: Ragged, rows: np.ndarray) -> np.ndarray:
    """Return the intersection size of `sorted_set` with each of the given rows."""
    values, offsets = other_sets
    sizes = offsets[rows + 1] - offsets[rows]
    found = (
        arrays.find_sorted(
            sorted_set, values[arrays.concat_ranges(offsets[rows], sizes)]
        )
        >= 0
    )
    return arrays.segment_sums(found, arrays.sizes_to_offsets(sizes))


class ShingleSets:
    """Precomputed sets for rows of `doc_id`, `component`, `text` and rarest-first `prefix`."""

    def __init__(self, rows: pa.RecordBatch, similarity: Similarity):
        self.ids = rows["doc_id"].to_numpy()
        self.components = rows["component"].to_numpy()
        self.rarest = arrays.from_lists(rows["prefix"])
        self.sets = tokens, offsets = similarity.sets(rows["text"])
        self.sizes = np.diff(offsets)
        self.further_prefixes = []
        for order in range(1, similarity.orders):
            ranks = arrays.mix64(tokens.view(np.uint64) + np.uint64(order))
            ranked = arrays.distinct_per_row(ranks, offsets)
            self.further_prefixes.append(
                take_prefixes(ranked, similarity.prefix_sizes(self.sizes))
            )


class BlockIndex(ShingleSets):
    """The documents in one block, with an inverted index on their rarest-first prefixes."""

    def __init__(self, rows: pa.RecordBatch, similarity: Similarity):
        super().__init__(rows, similarity)
        self._similarity = similarity
        tokens, offsets = self.rarest
        order = np.argsort(tokens)
        self._tokens = tokens[order]
        self._holders = arrays.offsets_to_row_indices(offsets)[order]
        self._positions = order - offsets[self._holders]
        self._joined = self.components.copy()

    def all_links(self, probes: ShingleSets) -> Iterator[tuple[int, int]]:
        """Yield (probe id, indexed id) for every match where the indexed id is greater."""
        for probe, probe_id in enumerate(probes.ids.tolist()):
            candidates = self._candidates(probes, probe)
            for match in self._verified(
                probes, probe, candidates[self.ids[candidates] > probe_id]
            ):
                yield probe_id, self.ids[match]

    def spanning_links(self, probes: ShingleSets) -> Iterator[tuple[int, int]]:
        """Yield edges between components that give the same connectivity as `all_links`.

        Candidates are verified in small batches. After a match, candidates already connected to it
        are skipped, so a large cluster of near-duplicates needs only a few comparisons per probe.
        """
        for probe, component in enumerate(probes.components.tolist()):
            pending = self._candidates(probes, probe)
            batch_size = 8
            pending = pending[self.components[pending] != component]
            while len(pending := pending[self._joined[pending] != component]):
                matches = self._verified(probes, probe, pending[:batch_size])
                for other in set(self._joined[matches].tolist()):
                    component, merged = sorted((component, other))
                    self._joined[self._joined == merged] = component
                    yield component, merged
                pending = pending[batch_size:]
                batch_size = min(4 * batch_size, 512)

    def _candidates(self, probes: ShingleSets, probe: int) -> np.ndarray:
        """Return rows that share a prefix shingle with the probe and pass the positional filter."""
        prefix = _get_row(probes.rarest, probe)
        size = probes.sizes[probe]
        starts = np.searchsorted(self._tokens, prefix)
        counts = np.searchsorted(self._tokens, prefix, "right") - starts
        postings = arrays.concat_ranges(starts, counts)
        rows, first = np.unique(self._holders[postings], return_index=True)
        position = np.repeat(np.arange(len(prefix)), counts)[first]
        max_overlap = np.minimum(
            size - position, self.sizes[rows] - self._positions[postings[first]]
        )
        return rows[self._similarity.suffices(max_overlap, size, self.sizes[rows])]

    def _verified(
        self, probes: ShingleSets, probe: int, rows: np.ndarray
    ) -> np.ndarray:
        """Return the `rows` that pass the remaining prefix filters and the exact Jaccard check."""
        for probe_prefixes, index_prefixes in zip(
            probes.further_prefixes, self.further_prefixes
        ):
            if len(rows):
                rows = rows[
                    _shared(_get_row(probe_prefixes, probe), index_prefixes, rows) > 0
                ]
        overlap = _shared(_get_row(probes.sets, probe), self.sets, rows)
        return rows[
            self._similarity.suffices(overlap, probes.sizes[probe], self.sizes[rows])
        ]
