"""Deterministic, size-limited sampling of labelled texts for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from cardsift.llm.tasks import select_texts
from cardsift.sources.scratch import materialize, temporary_folder


def sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> tuple[pa.Array, np.ndarray]:
    """Return up to `max_examples` texts, totalling at most `max_bytes`, and their boolean labels.

    Documents are selected in order of id hash. Texts that exceed the remaining byte budget are
    skipped, never truncated. Labels other than 0 and 1 are ignored, and 1 takes precedence if an
    id has both. Identical texts are deduplicated.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1))
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max(label_col) == 1).alias("flag")
    )
    sampled_labels = (
        doc_labels.withColumn("lot", xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_examples)
    )
    texts = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    with temporary_folder(docs.sparkSession) as folder:
        texts = materialize(
            texts.groupBy("lot", "flag").agg(F.max("text").alias("text")), folder
        )
        sizes = texts.select("lot", xxhash64("text"), octet_length("text")).collect()
        id_hash_by_text_hash, remaining_bytes = {}, max_bytes
        for id_hash, text_hash, size in sorted(sizes):
            if size <= remaining_bytes and text_hash not in id_hash_by_text_hash:
                id_hash_by_text_hash[text_hash] = id_hash
                remaining_bytes -= size
        selected_keys = docs.sparkSession.createDataFrame(
            pa.table({"lot": pa.array(list(id_hash_by_text_hash.values()), pa.int64())})
        )
        examples = texts.join(broadcast(selected_keys), "lot").toArrow().sort_by("lot")
    return examples["text"].combine_chunks(), examples["flag"].to_numpy()
