"""Readers for datasets: directories with one `<table>.parquet` file or directory per input table."""

from pyspark.sql import DataFrame, SparkSession

from cardsift import schemas
from cardsift.session import prepare
from cardsift.sources.feeds import MAX_BATCH_BYTES
from cardsift.sources.files import Location

TABLES = {
    "bronze_transactions": schemas.BRONZE,
    "csv_records": schemas.CSV_RECORDS,
    "damaged_csv_records": schemas.CSV_RECORDS,
    "holdout_transactions": schemas.HOLDOUT,
    "review_ids": schemas.REVIEW_IDS,
    "broker_messages": schemas.ENVELOPE,
    "stream_transactions": schemas.LIVE,
    "stream_errors": schemas.ERRORS,
    "late_labels": schemas.LABELS,
    "score_requests": schemas.REQUESTS,
    "score_log": schemas.SCORE_LOG,
    "feature_log": schemas.FEATURE_LOG,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return (
        prepare(spark).read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a file stream, without copying its files."""
    reader = prepare(spark).readStream.schema(TABLES[name])
    reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    table_path = Location(spark, f"{data_dir}/{name}.parquet")
    if table_path.is_folder():
        return reader.parquet(str(table_path))
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
