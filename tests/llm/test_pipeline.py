"""Test the pipeline on a synthetic corpus with a case for each stage. Toxic words are made up."""

import random

from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cardsift.llm import corpus
from tests.comparing import sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, labels, make_random_words, table


def write_corpus(
    spark, corpus_dir, rows: list[tuple], toxicity_labels: dict, items: list[tuple]
) -> str:
    table(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels(spark, "toxic", toxicity_labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, items, "item_id").write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(11)

    def make_line(n_words: int) -> str:
        return " ".join(make_random_words(rng, n_words))

    clean_rows = [(n, f"{make_line(100)}\n{make_line(8)}") for n in range(150)]
    toxic_rows = [
        (n, f"{make_line(20)} grumph {make_line(30)} snarkle") for n in range(200, 240)
    ]
    toxicity_labels = {n: int(n >= 200) for n, _ in clean_rows + toxic_rows[:30]}
    benchmark_text = make_line(30)
    unique_line = make_line(40)
    injected_rows = [
        (300, clean_rows[0][1]),
        (301, f"{unique_line}\n{clean_rows[1][1]}"),
        (302, f"now {clean_rows[2][1]}"),
        (303, f"{make_line(60)} {benchmark_text.upper()}"),
    ]
    rows = clean_rows + toxic_rows + injected_rows + EDGE_CASE_ROWS
    encoded = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, rows, toxicity_labels, [(1, benchmark_text)]),
    )

    tokenizer = SentencePieceProcessor(
        model_file=corpus.resolve_tokenizer_path(corpus.PIECE_MODEL)
    )
    expected_rows = [*clean_rows, (301, unique_line), *EDGE_CASE_ROWS]
    assert sorted_rows(encoded.select("doc_id", "ids")) == sorted_rows(
        [(doc_id, tokenizer.encode(text or "")) for doc_id, text in expected_rows]
    )


def test_line_dedup_updates_n_chars_for_modified_docs(spark):
    docs = table(spark, [(1, "a\nb\nc"), (2, "é\na\nb\nc")]).withColumn(
        "n_chars", lit(99)
    )
    deduped_docs = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert deduped_docs.dtypes == docs.dtypes
    assert sorted_rows(deduped_docs["doc_id", "text", "n_chars"]) == [
        (1, "a\nb\nc", 99),
        (2, "é", 1),
    ]


def test_decontamination_keeps_clean_docs_with_same_id(spark, tmp_path):
    benchmark_text = " ".join(make_random_words(random.Random(12), 30))
    clean_rows = [(1, "a clean text"), (None, "another clean text")]
    corpus_dir = write_corpus(spark, tmp_path, [], {}, [(1, benchmark_text)])
    docs = table(spark, [*clean_rows, (1, benchmark_text), (None, benchmark_text)])
    filtered_docs = corpus_pipeline.drop_contaminated(spark, docs, corpus_dir)
    assert sorted_rows(filtered_docs.select("doc_id", "text")) == sorted_rows(
        clean_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], {}, [])).count()
        == 0
    )
