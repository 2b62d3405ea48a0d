"""Deduplicate runs of consecutive lines across a corpus by winnowing line hashes.

A run is eligible if it meets the minimum line count or word count. The window at each line is the
shortest eligible run starting there, and its minimum line hash is its fingerprint, so all copies of
an eligible run have the same fingerprint at the same offset. Positions (anchors) whose fingerprint
occurs more than once are expanded in both directions into every candidate run up to the maximum
window size. Identical candidates are grouped instead of compared pairwise, and all but the first
occurrence are removed. Candidates overlap, so longer duplicate runs are removed in full.

Implemented entirely with native Spark expressions, aggregations and joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsift.llm.expressions import WORD_PATTERN, indexes, let, winnow
from cardsift.llm.lookups import broadcast_if_small, document_key, skew_join
from cardsift.llm.tasks import select_texts
from cardsift.operators.shaping import select_without_inlining
from cardsift.sources.files import Location
from cardsift.sources.scratch import materialize, temporary_folder

_WHITESPACE = " \t\n\x0b\x0c\r"
# Zero-width matches on both sides of a newline and after the space that follows a sentence.
_SENTENCE_BOUNDARY = r"(?=\n)|(?<=\n|[.!?]\x20)"


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    wrap_sentences: bool = False,
) -> DataFrame:
    """Remove duplicate runs from `text` and set `n_lines_removed`, keeping all rows and columns.

    A line is removed if it belongs to a run of `min_lines` lines or `min_words` words that also
    starts earlier, either in a document with a smaller id or in the same document. Lines are
    trimmed and compared by 64-bit hash. Blank lines are preserved and neither count towards nor
    break a run. The first occurrence of a line is never removed.

    When a paragraph is a single line, a duplicate passage may be embedded in it. Set
    `wrap_sentences` to treat each sentence as a line and remove the passage's complete sentences.
    This mode preserves all newlines. Short sentences repeat by chance, so also raise `min_lines`.

    Null and empty texts are returned unchanged. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort first, and ties on id are broken by text hash.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run needs at least one line and one word")
    with temporary_folder(docs.sparkSession) as temp_dir:
        sketches = materialize(
            _build_sketches(docs, min_lines, min_words, wrap_sentences), temp_dir
        )
        runs = _candidate_runs(
            sketches, _shared_anchors(sketches, temp_dir), min_lines, min_words
        )
        deletions = materialize(
            _find_duplicate_lines(materialize(runs, temp_dir), temp_dir)
        )

    deletions = broadcast_if_small(deletions, 64 + 4 * size("deleted"))
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    text = col("row.text").cast("string")
    deleted_lines = col("deleted")
    remaining_text = _remove_lines(text, deleted_lines, wrap_sentences)
    deduped_text = when(deleted_lines.isNull(), text).otherwise(remaining_text)
    n_removed = coalesce(array_size(deleted_lines), lit(0)).cast("long")
    row = (
        col("row")
        .withField("text", deduped_text)
        .withField("n_lines_removed", n_removed)
    )
    return (
        keyed_docs.join(deletions, "document", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _split_lines(text: Column | str, wrap_sentences: bool) -> Column:
    return split(text, _SENTENCE_BOUNDARY if wrap_sentences else "\n")


def _count_run_words(start: Column, n_lines: int) -> Column:
    """Count the words in `n_lines` lines from `start`. Null if the run is out of bounds."""
    return sum(
        (get("words", start + i) for i in range(1, n_lines)), get("words", start)
    )


def _counts(start: Column, n_lines: int, min_lines: int, min_words: int) -> Column:
    return _count_run_words(start, n_lines) >= (
        0 if n_lines >= min_lines else min_words
    )


def _build_sketches(
    docs: DataFrame, min_lines: int, min_words: int, wrap_sentences: bool
) -> DataFrame:
    """Compute `numbers`, `hashes`, `words` and winnowed `anchors` for each text's non-blank lines."""

    def line_stats(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            xxhash64(btrim(line, lit(_WHITESPACE))).alias("hash"),
            regexp_count(line, lit(WORD_PATTERN)).alias("words"),
        )

    def window_size(start: Column) -> Column:
        sizes = range(1, min_lines + 1)
        return coalesce(
            *(when(_counts(start, n, min_lines, min_words), n) for n in sizes)
        )

    lines = F.filter(
        transform(_split_lines("text", wrap_sentences), line_stats),
        lambda line: line["words"] > 0,
    )
    texts = select_texts(docs).withColumn("document", document_key())
    doc_lines = select_without_inlining(texts, ["document"], {"lines": lines})
    fields = {"numbers": "lines.number", "hashes": "lines.hash", "words": "lines.words"}
    sketches = select_without_inlining(
        doc_lines, ["document"], {k: col(v) for k, v in fields.items()}
    )
    starts = F.filter(
        indexes(size("hashes")), lambda start: window_size(start).isNotNull()
    )
    return sketches.withColumn("anchors", winnow(col("hashes"), starts, window_size))


def _shared_anchors(sketches: DataFrame, temp_dir: Location) -> DataFrame:
    """Return each document's anchors whose fingerprint occurs more than once in the corpus."""

    def anchor_struct(anchor: Column) -> Column:
        return struct(
            col("hashes")[anchor].alias("fingerprint"), anchor.alias("anchor")
        )

    fingerprints = sketches.select(
        "document", inline(transform("anchors", anchor_struct))
    )
    shared = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = skew_join(
        fingerprints, materialize(shared, temp_dir), "fingerprint", col("document")
    )
    return matches.groupBy("document").agg(collect_set("anchor").alias("shared"))


def _candidate_runs(
    sketches: DataFrame, anchors: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return all eligible runs of up to `min_lines` lines that contain a shared anchor."""

    def runs_of_length(n_lines: int) -> Column:
        def run_struct(start: Column) -> Column:
            return struct(
                xxhash64(F.slice("hashes", start + 1, n_lines)).alias("content"),
                F.slice("numbers", start + 1, n_lines).alias("lines"),
            )

        starts = transform(
            "shared", lambda anchor: sequence(anchor - n_lines + 1, anchor)
        )
        starts = array_distinct(flatten(starts))
        eligible_starts = F.filter(
            starts, lambda start: _counts(start, n_lines, min_lines, min_words)
        )
        return transform(eligible_starts, run_struct)

    runs = concat(*(runs_of_length(n_lines) for n_lines in range(1, min_lines + 1)))
    return sketches.join(anchors, "document").select("document", inline(runs))


def _find_duplicate_lines(runs: DataFrame, temp_dir: Location) -> DataFrame:
    """Return each document's line numbers in duplicate runs, excluding first occurrences."""
    position = struct("document", col("lines")[0].alias("line"))
    first_seen = runs.groupBy("content").agg(
        F.min(position).alias("first"), count("*").alias("copies")
    )
    first_seen = materialize(first_seen.filter("copies > 1").drop("copies"), temp_dir)
    duplicates = skew_join(runs, first_seen, "content", position, 96).filter(
        position != col("first")
    )
    lines = duplicates.select("document", explode("lines").alias("line"))
    return lines.groupBy("document").agg(collect_set("line").alias("deleted"))


def _remove_lines(text: Column, deleted_lines: Column, wrap_sentences: bool) -> Column:
    def join_remaining(lines: Column) -> Column:
        keep_indexes = array_except(indexes(size(lines)), deleted_lines)
        return array_join(
            transform(keep_indexes, lambda i: lines[i]), "" if wrap_sentences else "\n"
        )

    return let(_split_lines(text, wrap_sentences), join_remaining)
