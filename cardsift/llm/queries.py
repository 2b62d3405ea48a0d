"""Report queries that run each operator on a corpus directory. All take `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from cardsift.llm import (
    corpus,
    credentials,
    decontamination,
    jaccard_join,
    language_model,
    line_dedup,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    token_files,
    toxicity,
)
from cardsift.llm.shingle_sets import Similarity
from cardsift.sources.scratch import create_scratch_folder


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a byte-level model and a word baseline trained on 80% of the corpus."""
    docs = corpus.read(spark, data_dir, "documents").withColumn(
        "held_out", corpus.held_out(5)
    )
    model = language_model.train(docs.filter(~col("held_out")))
    return language_model.score(docs, model, carry=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential spans per document, with counts and a digest of strong-pattern matches.

    Strong patterns report the full match, so an assignment's span covers its name and its value.
    """
    strong_kinds = [
        pattern.name for pattern in credentials.CREDENTIAL_PATTERNS if pattern.strong
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def adjust_start(span: Column) -> Column:
        start = when(span["kind"].isin(*strong_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        return span.withField("start", start)

    def format_spans(spans: Column) -> Column:
        sorted_spans = sort_array(transform(spans, adjust_start))
        formatted = transform(
            sorted_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return credentials.find_credentials(
        corpus.read(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(F.filter("spans", lambda span: span["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents pass the heuristic rules and resemble those labelled high quality."""
    docs = corpus.read(spark, data_dir, "documents")
    positives = corpus.read(spark, data_dir, "labels").filter(col("quality") == 1)
    return quality_rules.evaluate_quality(
        docs, target=corpus.filter_by_ids(docs, positives.select("doc_id"))
    )


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with site-level priors, training on two thirds of the labels.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    docs, labels = (
        corpus.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality_classifier.train(docs, labels.filter(~corpus.held_out(3)))
    docs = docs.withColumn("held_out", corpus.held_out(3))
    return quality_classifier.classify(
        docs, model, col("source"), col("lang"), carry=["doc_id", "held_out"]
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with a digest of the matched item ids."""
    docs, benchmark = (
        corpus.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking texts with Jaccard similarity >= 85% on 4-word shingles."""
    docs = corpus.read(spark, data_dir, "documents")
    groups = jaccard_join.components(docs, Similarity(width=4, percent=85))
    return groups.select("doc_id", "n_shingles", "component_id", "class_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each text and report the number of lines removed."""
    docs = corpus.read(spark, data_dir, "documents")
    return line_dedup.remove_repeated_runs(docs.select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on two thirds of the labels."""
    docs, labels = (
        corpus.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train(docs, labels.filter(~corpus.held_out(3)))
    docs = docs.withColumn("held_out", corpus.held_out(3))
    return toxicity.score(docs, model, carry=["doc_id", "held_out"])


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all texts as compressed token ids, then read back their offsets and checksums."""
    docs = corpus.read(spark, data_dir, "documents")
    output_dir = create_scratch_folder(spark, "tokens")
    tokenizer_path = corpus.resolve_tokenizer_path(corpus.WORD_TOKENIZER)
    token_files.write_tokens(docs, output_dir, tokenizer_path, end_id=1, by_word=True)
    tokenized = token_files.read_tokens(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and report whether it round-trips."""
    docs = corpus.read(spark, data_dir, "documents")
    return sentence_pieces.encode(
        docs, corpus.resolve_tokenizer_path(corpus.PIECE_MODEL)
    )
