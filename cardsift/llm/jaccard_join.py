"""Exact Jaccard similarity self-join on word shingles, using multiple prefix filters.

Under any global ordering of shingles, two similar sets share a shingle in their prefixes. Only
candidate pairs that pass this filter under several orderings are verified (Rong et al., 2013).

1. Group identical sets into equivalence classes, each represented by its smallest id.
2. Prune classes whose prefix in hash order is almost entirely unique to them, as they cannot have
   a match. This eliminates most of a corpus while shuffling only a fraction of its shingles.
3. Compute prefixes for the remaining classes in rarest-first order, which puts boilerplate last.
4. Hash-partition the classes into blocks. Each class probes the blocks it shares a prefix shingle
   with, where the filters for all orderings are applied and the remaining candidates verified.
   Candidate pairs exist only within tasks, and frequent shingles are spread across all blocks.

For connected components, a first pass probes with one pivot per frequent shingle, which connects
most documents containing it. Only those left unconnected need to probe for it in the second pass.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardsift.llm import arrays, tasks
from cardsift.llm.components import connected_components
from cardsift.llm.lookups import Lookup, broadcast_if_small, skew_join, map_with_lookup
from cardsift.llm.shingle_sets import BlockIndex, ShingleSets, Similarity, take_prefixes
from cardsift.sources.files import Location
from cardsift.sources.scratch import materialize, temporary_folder

# Performance tuning only: these values never affect the join result.
_BLOCK_SHINGLES = 1 << 20
_MARGIN_PERCENT = 5
_FREQUENT_SHINGLE_THRESHOLD = 16

_LOCATION_FIELDS = ("block", "size", "largest", "rank")
_Matcher = Callable[[BlockIndex, ShingleSets], Iterator[tuple[int, int]]]


def components(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `class_id` and `component_id` for each row. `class_id` is the
    smallest id with an identical shingle set; `component_id` is the smallest id in the component.
    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text shorter than the shingle size forms a single shingle.

    Null, empty and blank texts never match. Neither do rows with a null id, whose class and
    component are null. Rows that share an id belong to the same component.
    """
    with temporary_folder(docs.sparkSession) as folder:
        join = _JaccardJoin(docs, similarity, folder)
        singletons = join.members(roots=None)
        pivot_edges = join.links(
            singletons, join.pivot_visits(singletons), BlockIndex.spanning_links
        )
        initial_roots = connected_components(pivot_edges, folder)
        clustered = join.members(roots=initial_roots)
        remaining_edges = join.links(
            clustered, join.all_visits(clustered), BlockIndex.spanning_links
        )
        duplicate_edges = join.classes.select("doc_id", "class_id")
        roots = materialize(
            connected_components(
                remaining_edges.union(initial_roots).union(duplicate_edges), folder
            )
        )
    result = join.classes.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return result.withColumn("component_id", coalesce("root", "doc_id")).drop("root")


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of similar classes (`class_id` < `other_id`) and each row's class.

    See `components` for the definition of a class and for edge cases. Prefer that function when
    near-duplicate clusters are large, since the number of pairs is quadratic in cluster size.
    """
    with temporary_folder(docs.sparkSession) as folder:
        join = _JaccardJoin(docs, similarity, folder)
        singletons = join.members(roots=None)
        edges = join.links(
            singletons, join.all_visits(singletons), BlockIndex.all_links
        )
        return materialize(edges.distinct()), join.classes


class _JaccardJoin:
    """Materialized intermediate results shared by all probe passes of the join."""

    def __init__(self, docs: DataFrame, similarity: Similarity, folder: Location):
        self._similarity = similarity
        self._folder = folder
        texts = tasks.select_texts(docs).withColumn(
            "doc_id", col("doc_id").cast("long")
        )
        sketches = materialize(_build_sketches(texts, similarity), folder)
        with_class_id = _with_class_id(sketches, folder)
        self.classes = materialize(
            with_class_id.select("doc_id", "n_shingles", "class_id")
        )
        representatives = with_class_id.filter("doc_id = class_id AND n_shingles > 0")
        candidate_ids = broadcast_if_small(
            materialize(_candidate_class_ids(representatives), folder)
        )
        texts = materialize(
            texts.join(candidate_ids, "doc_id", "left_semi").distinct(), folder
        )
        self._prefixed = materialize(
            _with_rarest_first_prefix(texts, similarity, folder), folder
        )
        total_shingles = self._prefixed.agg(F.sum("size")).first()[0] or 0
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._blocks = max(n_partitions, 1 + total_shingles // _BLOCK_SHINGLES)

    def members(self, roots: DataFrame | None) -> DataFrame:
        """Return the candidates with their assigned `block`, current `component` and its `rank`."""
        members = self._prefixed.withColumn(
            "block", pmod(xxhash64("doc_id"), self._blocks)
        )
        rank = _rank(lit(1), col("doc_id"))
        if roots is not None:
            component_sizes = materialize(roots.groupBy("root").count(), self._folder)
            doc_ranks = skew_join(roots, component_sizes, "root", col("node")).select(
                col("node").alias("doc_id"),
                _rank(col("count"), col("root")).alias("rank"),
            )
            members = members.join(broadcast_if_small(doc_ranks), "doc_id", "left")
            rank = coalesce("rank", rank)
        return members.withColumn("rank", rank).withColumn(
            "component", col("rank.component")
        )

    def pivot_visits(self, members: DataFrame) -> DataFrame:
        """Return one pivot per frequent shingle, with the locations (`places`) to probe.

        The pivot is the document in whose prefix the shingle appears earliest.
        """
        pivots = _aggregate_postings(self._entries(members, crowded=True)).select(
            "pivot.*", "places"
        )
        return pivots.withColumn("rank", _rank(lit(0), col("doc_id")))

    def all_visits(self, members: DataFrame) -> DataFrame:
        """Return every posting that may yield a match, with the locations (`places`) to probe."""
        # Safe to collect: the frequency threshold bounds the posting list of a rare shingle.
        rare_locations = collect_list(struct(*_LOCATION_FIELDS)).over(
            Window.partitionBy("token")
        )
        rare_probes = self._entries(members, crowded=False).withColumn(
            "places", rare_locations
        )

        postings = self._entries(members, crowded=True)
        doc_id = col("doc_id")
        cross_component = materialize(
            _aggregate_postings(postings).filter("lowest < highest"), self._folder
        )
        lower_ranked = skew_join(
            postings, cross_component.select("token", "highest"), "token", doc_id
        )
        lower_ranked = lower_ranked.filter("rank < highest").drop("highest")
        locations = cross_component.select("token", "places")
        row_bytes = 64 + 128 * size("places")
        frequent_probes = skew_join(lower_ranked, locations, "token", doc_id, row_bytes)
        return rare_probes.filter("size(places) > 1").unionByName(frequent_probes)

    def links(
        self, members: DataFrame, probes: DataFrame, matcher: _Matcher
    ) -> DataFrame:
        """Shuffle each document to blocks with higher-ranked candidates and run `matcher` there."""

        def is_candidate(location: Column) -> Column:
            sizes_compatible = (location["size"] <= col("largest")) & (
                col("size") <= location["largest"]
            )
            return sizes_compatible & (location["rank"] > col("rank"))

        targets = probes.select(
            "doc_id", F.filter("places", is_candidate)["block"].alias("wanted")
        )
        blocks = array_distinct(flatten(collect_set(sort_array("wanted"))))
        routes = materialize(
            targets.groupBy("doc_id").agg(blocks.alias("blocks")), self._folder
        )
        exploded_blocks = posexplode(
            concat(array("block"), coalesce("blocks", array()))
        )
        partitioned = (
            members.join(
                broadcast_if_small(routes, 64 + 8 * size("blocks")), "doc_id", "left"
            )
            .filter("blocks IS NOT NULL OR n_rare < size(prefix)")
            .select(
                exploded_blocks.alias("stop", "block"),
                "doc_id",
                "component",
                "prefix",
                "text",
            )
            .withColumn("visits", col("stop") > 0)
            .repartition(self._blocks, "block")
            .sortWithinPartitions("block", "visits")
        )
        match_task = _make_match_task(self._similarity, matcher)
        return tasks.map_batches(
            partitioned, match_task, "class_id long, other_id long"
        )

    def _entries(self, members: DataFrame, crowded: bool) -> DataFrame:
        """Return postings for the frequent prefix shingles if `crowded`, otherwise the rare ones.

        `largest` is the maximum size of a set that can match the document at that prefix position.
        """
        percent = self._similarity.percent
        shingles = posexplode("prefix").alias("position", "token")
        postings = members.select("doc_id", "block", "rank", "size", "n_rare", shingles)
        postings = postings.filter((col("position") >= col("n_rare")) == crowded)
        max_overlap = col("size") - col("position")
        return postings.withColumn(
            "largest", floor(max_overlap * (100 + percent) / percent) - col("size")
        )


def _rank(component_size: Column, component_id: Column) -> Column:
    """Rank by size, then id. Lower ranks probe higher ones to avoid copying large components."""
    return struct(
        component_size.cast("long").alias("members"), component_id.alias("component")
    )


def _aggregate_postings(postings: DataFrame) -> DataFrame:
    """Aggregate postings by shingle, with at most one `places` element per block."""
    block_stats = postings.groupBy("token", "block").agg(
        F.min(struct("position", "doc_id", "size", "largest")).alias("pivot"),
        F.min("rank").alias("lowest"),
        F.max("rank").alias("rank"),
        F.min("size").alias("size"),
        F.max("largest").alias("largest"),
    )
    return block_stats.groupBy("token").agg(
        F.min("pivot").alias("pivot"),
        F.min("lowest").alias("lowest"),
        F.max("rank").alias("highest"),
        collect_list(struct(*_LOCATION_FIELDS)).alias("places"),
    )


def _build_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each shingle set's size, digest and extended prefix in hash order (`lead`).

    A similar set must contain at least `needed` of the shingles in `lead`.
    """

    def compute_sketches(chunk: pa.Array) -> tasks.Columns:
        tokens, offsets = similarity.sets(chunk)
        sizes = np.diff(offsets)
        digests = arrays.segment_sums(
            arrays.mix64(tokens.view(np.uint64)), offsets
        ).view(np.int64)
        prefix_sizes = similarity.prefix_sizes(sizes)
        extended_sizes = np.minimum(
            prefix_sizes + sizes * _MARGIN_PERCENT // 100, sizes
        )
        prefixes = arrays.as_lists(*take_prefixes((tokens, offsets), extended_sizes))
        return [
            sizes,
            digests,
            extended_sizes,
            extended_sizes - prefix_sizes + 1,
            prefixes,
        ]

    added_schema = (
        "n_shingles long, digest long, lead_size long, needed long, lead array<long>"
    )
    return tasks.map_texts(texts, compute_sketches, added_schema)


def _with_class_id(sketches: DataFrame, folder: Location) -> DataFrame:
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    keyed = sketches.withColumn(
        "set", when(is_matchable, struct("digest", "n_shingles"))
    )
    sets = keyed.filter(is_matchable).groupBy("set")
    sets = sets.agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    duplicate_sets = materialize(sets.filter("copies > 1").drop("copies"), folder)
    joined = skew_join(keyed, duplicate_sets, "set", col("doc_id"), 128, how="left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _candidate_class_ids(sketches: DataFrame) -> DataFrame:
    """Return the ids of classes that share enough `lead` shingles to possibly match another."""
    tokens = sketches.select("doc_id", explode("lead").alias("token"))
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        token_counts.filter("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    unique_limits = sketches.groupBy("doc_id").agg(
        (F.sum("lead_size") - F.min("needed")).alias("spare")
    )
    return (
        unique_limits.join(unique_counts, "doc_id", "left")
        .filter("coalesce(own, 0) <= spare")
        .select("doc_id")
    )


def _with_rarest_first_prefix(
    texts: DataFrame, similarity: Similarity, folder: Location
) -> DataFrame:
    """Add each set's `size`, rarest-first `prefix` and number of infrequent shingles (`n_rare`)."""

    def extract_shingles(chunk: pa.Array) -> np.ndarray:
        return similarity.sets(chunk)[0]

    def count_shingles(chunk: pa.Array) -> tasks.Columns:
        return np.unique(extract_shingles(chunk), return_counts=True)

    def compute_prefixes(chunk: pa.Array, frequent_shingles: Lookup) -> tasks.Columns:
        tokens, offsets = similarity.sets(chunk)
        (counts,) = frequent_shingles.get(tokens, "count")
        sorted_sets = (
            tokens[np.lexsort((counts, arrays.offsets_to_row_indices(offsets)))],
            offsets,
        )
        sizes = np.diff(offsets)
        prefixes = arrays.as_lists(
            *take_prefixes(sorted_sets, similarity.prefix_sizes(sizes))
        )
        return [sizes, prefixes, arrays.segment_sums(counts == 0, offsets)]

    partial_counts = tasks.map_texts(
        texts, count_shingles, "key long, count long", carry=()
    )
    counts = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    frequent_shingles = materialize(
        counts.filter(col("count") >= _FREQUENT_SHINGLE_THRESHOLD), folder
    )
    with_text_copy = texts.withColumn("whole", col("text"))
    added_schema = "size long, prefix array<long>, n_rare long"
    prefixed = map_with_lookup(
        with_text_copy,
        frequent_shingles,
        extract_shingles,
        compute_prefixes,
        added_schema,
        ["doc_id", "whole"],
    )
    return prefixed.withColumnRenamed("whole", "text")


def _make_match_task(similarity: Similarity, matcher: _Matcher) -> Callable:
    """Return a task that indexes one block at a time and streams its probe rows against it."""

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for chunk in tasks.iter_chunks(batches):
            keys = 2 * chunk["block"].to_numpy() + chunk["visits"].to_numpy(
                zero_copy_only=False
            )
            for key, start, count in zip(
                *np.unique(keys, return_index=True, return_counts=True)
            ):
                yield key, chunk.slice(start, count)

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_index = None
        for key, group in itertools.groupby(
            split_by_key(batches), lambda pair: pair[0]
        ):
            if key % 2 == 0:
                block_index = BlockIndex(
                    pa.concat_batches([batch for _, batch in group]), similarity
                )
                continue
            for _, batch in group:
                edges = np.array(
                    list(matcher(block_index, ShingleSets(batch, similarity))), np.int64
                )
                yield pa.record_batch(
                    list(edges.reshape(-1, 2).T), ["class_id", "other_id"]
                )

    return match_partition
