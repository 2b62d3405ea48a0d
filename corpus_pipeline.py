"""Corpus pipeline: filter toxic, duplicate and contaminated documents, then tokenize the rest.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing
`labels` and `benchmark`. All stages except the last preserve the input columns. Null and empty
texts pass every filter, and identical rows are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from cardsift.llm import (
    corpus,
    decontamination,
    jaccard_join,
    line_dedup,
    sentence_pieces,
    toxicity,
)
from cardsift.llm.lookups import document_key
from cardsift.sources.scratch import materialize, temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier, holding out a third of the labels, and drop flagged documents."""
    labels = corpus.read(spark, sf_dir, "labels").filter(~corpus.held_out(3))
    model = toxicity.train(corpus.read(spark, sf_dir, "documents"), labels)
    keyed_docs = docs.select(document_key().alias("document"), "text")
    toxic_docs = toxicity.score(keyed_docs, model, carry=["document"]).filter(
        "predicted = 1"
    )
    return corpus.exclude_by_key(docs, toxic_docs.select("document"), document_key())


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines and drop any documents left blank as a result."""
    packed_docs = docs.select("doc_id", "text", struct("*").alias("row"))
    deduped_docs = line_dedup.remove_repeated_runs(packed_docs)
    is_modified = col("n_lines_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, length).otherwise(col("row.n_chars"))
        )
    filtered_docs = deduped_docs.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_docs.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    duplicates = jaccard_join.components(docs).filter("doc_id != component_id")
    return corpus.exclude_by_key(docs, duplicates.select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    overlap = decontamination.find_contamination(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )
    return corpus.exclude_by_key(
        docs, overlap.filter("contaminated").select("document"), document_key()
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token IDs and check that they round-trip."""
    return sentence_pieces.encode(
        docs, corpus.resolve_tokenizer_path(corpus.PIECE_MODEL)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = corpus.read(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_folder(spark) as temp_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(final_stage(spark, docs, sf_dir))
