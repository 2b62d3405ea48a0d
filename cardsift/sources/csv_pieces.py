"""Write a table of CSV records to files, chunked so that tasks can write them in parallel.

Chunks are stored in partition directories named `file_path=<file name>/piece=<chunk number>`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from cardsift.sources.csv_records import UNCLOSED_QUOTE_PATTERN, VALID_QUOTING_PATTERN

CHUNK_FILE_GLOB = "part-*.txt"
CHUNK_PATH_PATTERN = r"/file_path=([^/]+)/piece=(-?\d+)/[^/]+\z"
RECORDS_PER_CHUNK = 250_000


def write_records(records_df: DataFrame, path: str, records_per_chunk: int) -> None:
    """Write numbered records in chunks, with each header alone in chunk 0.

    A record with an unclosed quote or an unquoted line break has no detectable boundary. Such
    records are written to negative-numbered chunks, one line each. The chunk sizes sum to the
    exact size of the source file.
    """
    text = col("record_text")
    has_clear_boundary = text.rlike(VALID_QUOTING_PATTERN) | ~(
        text.contains("\n") | text.rlike(UNCLOSED_QUOTE_PATTERN)
    )
    chunk_number = expr(
        f"if(record_no = 0, 0, abs(record_no DIV {records_per_chunk}) + 1)"
    )
    line = expr(r"if(piece < 0, replace(record_text, '\n', ' '), record_text) AS line")
    partition_cols = ["file_path", "piece"]
    chunked_df = records_df.withColumn(
        "piece", when(has_clear_boundary, chunk_number).otherwise(-chunk_number)
    )
    sorted_df = chunked_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "record_no"
    )
    sorted_df.select(*partition_cols, line).write.partitionBy(*partition_cols).text(
        path
    )
