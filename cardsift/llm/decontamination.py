"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each word window.
Texts that share a window select the same k-gram from it, so joining on fingerprints finds every
shared window. Each seed match is then extended word by word in both directions, which also rules
out hash collisions.

Items shorter than a window are winnowed at smaller scales, each half the previous one. Documents
are fingerprinted only at the scales required by at least one item.

Implemented entirely with Spark expressions, aggregations and joins.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    inline,
    least,
    lit,
    octet_length,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from cardsift.llm.expressions import split_on_spaces, indexes, winnow
from cardsift.llm.lookups import broadcast_if_small, document_key, skew_join
from cardsift.llm.tasks import select_texts, text_or_empty
from cardsift.operators.shaping import select_without_inlining
from cardsift.sources.files import Location
from cardsift.sources.scratch import materialize, temporary_folder

# ASCII letters, digits and all non-ASCII characters count as word characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Check each row of `docs` for overlap with `benchmark` (columns `item_id` and `text`).

    A window is `window_size` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case and punctuation. Returns one row per input row, with `doc_id`,
    `n_words` and:

    - `document`: the row's `document_key`, which distinguishes texts with the same id;
    - `hit_words`: the zero-based positions of the `n_hit` words covered by a matching window;
    - `item_ids`: the ids of the matched items, as sorted strings;
    - `contaminated`: whether there are hits and they cover at least `min_hit_percent` of the words.

    Null and empty texts have no words and never match. Duplicate items count once; items with a
    null id contribute hits but are omitted from `item_ids`. Documents with duplicate or null ids
    each get their own result.
    """
    texts = select_texts(docs).withColumn("document", document_key())
    with temporary_folder(docs.sparkSession) as folder:
        items = select_without_inlining(
            benchmark, ["item_id"], {"words": _normalized_words()}
        ).filter("size(words) > 0")
        items = items.withColumn("needed", least(size("words"), lit(window_size)))
        items = items.withColumn("scale", _window_scale(col("needed"), window_size))
        scales = sorted(
            row.scale for row in items.select("scale").distinct().collect()
        ) or [window_size]
        item_fingerprints = materialize(_item_fingerprints(items, scales), folder)
        hits = materialize(_hits(texts, item_fingerprints, scales, folder))
        seed = struct("fingerprint", "position", "scale")
        seeds = (
            hits.filter("scale > 0")
            .groupBy("document")
            .agg(collect_set(seed).alias("seeds"))
        )
        seeds = broadcast_if_small(materialize(seeds, folder), 64 + 40 * size("seeds"))
        candidate_docs = texts.join(seeds, "document")
        matches = materialize(
            _extend_seeds(
                materialize(_seed_contexts(candidate_docs), folder), item_fingerprints
            )
        )

    word_counts = hits.filter("scale = 0").selectExpr(
        "document", "bigint(position) AS n_words"
    )
    result = word_counts.join(matches, "document", "left").select(
        "document.doc_id",
        "document",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
    )
    n_hit = size("hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return result.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})


def _normalized_words() -> Column:
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    return split_on_spaces(
        translate(text_or_empty(), string.ascii_uppercase + _SEPARATORS, replacements)
    )


def _word_hashes(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _window_scale(min_match_words: Column, window_size: int) -> Column:
    """Return the largest scale (`window_size` repeatedly halved) not above `min_match_words`."""
    scales = [window_size >> shift for shift in range(window_size.bit_length())]
    return coalesce(*(when(min_match_words >= scale, scale) for scale in scales))


def _fingerprints(hashes: Column, scale: int) -> Column:
    """Return fingerprints and their positions, with at least one per window of `scale` words."""
    k = scale // 2 + 1

    def hash_kgram(position: Column) -> Column:
        return xxhash64(F.slice(hashes, position + 1, k))

    def build_fingerprint(position: Column) -> Column:
        return struct(
            xxhash64(hash_kgram(position), lit(scale)).alias("fingerprint"),
            position.alias("position"),
            lit(scale).alias("scale"),
        )

    kgram_hashes = transform(indexes(size(hashes) - k + 1), hash_kgram)
    positions = winnow(
        kgram_hashes, indexes(size(hashes) - scale + 1), lambda _: scale - k + 1
    )
    return transform(positions, build_fingerprint)


def _seed_with_context(seed: Column) -> Column:
    """Return a seed with its preceding words (nearest first) and the words starting at it.

    Both contexts are long enough to cover the longest window matched at the seed's scale.
    """
    position = seed["position"]
    context_size = 2 * seed["scale"] + 1
    n_before = least(position, context_size)
    return struct(
        seed["fingerprint"].alias("fingerprint"),
        position.alias("position"),
        reverse(F.slice("words", position - n_before + 1, n_before)).alias("before"),
        F.slice("words", position + 1, context_size).alias("onwards"),
    )


def _item_fingerprints(items: DataFrame, scales: list[int]) -> DataFrame:
    hashed = select_without_inlining(
        items, items.columns, {"hashes": _word_hashes(col("words"))}
    )
    fingerprints = coalesce(
        *(when(col("scale") == s, _fingerprints(col("hashes"), s)) for s in scales)
    )
    contexts = hashed.select(
        "item_id", "needed", inline(transform(fingerprints, _seed_with_context))
    )
    return contexts.select(
        "fingerprint",
        col("item_id").cast("string").alias("item_id"),
        "needed",
        col("before").alias("item_before"),
        col("onwards").alias("item_onwards"),
    ).distinct()


def _hits(
    texts: DataFrame, item_fingerprints: DataFrame, scales: list[int], folder: Location
) -> DataFrame:
    """Return the document fingerprints that also occur in a benchmark item.

    Each text also emits a sentinel row with scale 0 whose position is the word count, which avoids
    a second pass to count words.
    """
    sentinel_key = lit(0).cast("long").alias("fingerprint")
    lookup_keys = item_fingerprints.select("fingerprint").union(
        texts.sparkSession.range(1).select(sentinel_key)
    )
    sentinel = struct(
        sentinel_key, size("hashes").alias("position"), lit(0).alias("scale")
    )
    fingerprints = concat(
        array(sentinel), *(_fingerprints(col("hashes"), scale) for scale in scales)
    )
    hashed = select_without_inlining(
        texts, ["document"], {"hashes": _word_hashes(_normalized_words())}
    )
    rows = hashed.select("document", inline(fingerprints))
    return skew_join(
        rows, materialize(lookup_keys.distinct(), folder), "fingerprint", rows.document
    )


def _seed_contexts(candidate_docs: DataFrame) -> DataFrame:
    tokenized = select_without_inlining(
        candidate_docs, ["document", "seeds"], {"words": _normalized_words()}
    )
    return tokenized.select("document", inline(transform("seeds", _seed_with_context)))


def _extend_seeds(seeds: DataFrame, item_fingerprints: DataFrame) -> DataFrame:
    """Collect word positions and item ids per document for seeds that extend to a full window."""
    context = concat("item_before", "item_onwards")
    row_bytes = (
        128 + 16 * size(context) + octet_length(concat_ws("", "item_id", context))
    )
    pairs = skew_join(
        seeds, item_fingerprints, "fingerprint", col("document"), row_bytes
    )
    span_bounds = {
        "start": col("position") - _common_prefix_length("before", "item_before"),
        "end": col("position") + _common_prefix_length("onwards", "item_onwards"),
    }
    spans = select_without_inlining(
        pairs, ["document", "item_id", "needed"], span_bounds
    )
    spans_by_doc = (
        spans.filter(col("end") - col("start") >= col("needed"))
        .groupBy("document")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    positions = flatten(
        transform("spans", lambda span: sequence(span["start"], span["end"] - 1))
    )
    return spans_by_doc.select(
        "document", sort_array(array_distinct(positions)).alias("hit_words"), "item_ids"
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = zip_with(left_col, right_col, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")
