"""Scoring input as JSON Lines, with timestamps and dates as strings and numbers as JSON numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format
from pyspark.sql.types import StructType

from cardsift import schemas
from cardsift.functions.clock import DATE_FORMAT, SECONDS_FORMAT
from cardsift.functions.conversions import to_iso_date, to_iso_timestamp
from cardsift.session import prepare


def write_scoring_json(df: DataFrame, path: str) -> None:
    """Write rows containing the model inputs to a new directory, one JSON object per line."""
    formatted_cols = {
        "transaction_ts": date_format("transaction_ts", SECONDS_FORMAT),
        "customer_dob": date_format("customer_dob", DATE_FORMAT),
    }
    df.withColumns(formatted_cols).write.json(path, ignoreNullFields=False)


def read_scoring_json(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.SCORING_INPUT,
    typed: bool = True,
) -> DataFrame:
    """Read scoring input from JSON Lines, failing on malformed lines.

    If `typed` is false, the timestamp and date columns remain strings.
    """
    json_schema = schemas.with_string_fields(schema, "transaction_ts", "customer_dob")
    df = prepare(spark).read.json(path, schema=json_schema, mode="FAILFAST")
    if not typed:
        return df
    return df.withColumns(
        {
            "transaction_ts": to_iso_timestamp("transaction_ts"),
            "customer_dob": to_iso_date("customer_dob"),
        }
    )
