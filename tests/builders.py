"""Small inputs for tests. All people, cards and merchants here are made up for the tests."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift import schemas

LOADED_AT = datetime(2026, 1, 20, 6)
NOW = datetime(2026, 3, 16, 12)


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing keys become null; timestamps are UTC."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def record(trans_num: str | None = "t1", **overrides: object) -> dict:
    """Build a valid source record with lineage columns."""
    return {
        **dict.fromkeys(schemas.SOURCE_COLUMNS, "x"),
        "row_id": "1",
        "trans_date_trans_time": "2020-03-01 10:00:00",
        "cc_num": "0000111122223333",
        "merchant": "fraud_Corner Shop",
        "category": "home",
        "amt": "12.50",
        "state": "TX",
        "lat": "30.0",
        "long": "-97.0",
        "city_pop": "1000",
        "dob": "1980-05-05",
        "trans_num": trans_num,
        "unix_time": "1362132000",
        "merch_lat": "30.5",
        "merch_long": "-97.5",
        "is_fraud": "0",
        "ingestion_timestamp": LOADED_AT,
        "source_file": "raw/train/a.csv",
        **overrides,
    }


def make_csv_line(trans_num: str = "t1", **overrides: str) -> str:
    """Build a source record as a CSV line. Overrides are inserted verbatim, without quoting."""
    fields = record(trans_num, **overrides)
    return ",".join(fields[name] for name in schemas.SOURCE_COLUMNS)


CSV_HEADER = ",".join(["", *schemas.SOURCE_COLUMNS[1:]])


def write_csv(path: Path, lines: list[str], line_terminator: str = "\n") -> None:
    """Write a source CSV file with a header and the given lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(line + line_terminator for line in [CSV_HEADER, *lines]).encode()
    )


def make_event(trans_num: str | None = "t1", **overrides: object) -> str:
    """Build the JSON payload of a valid event."""
    fields = record(trans_num)
    return json.dumps({name: fields[name] for name in schemas.EVENT_FIELDS} | overrides)


def make_message(
    message_id: str,
    data: str | bytes = "",
    seconds: float = 0,
    sender: str | None = None,
) -> dict:
    """Build a message published and received `seconds` after `NOW`."""
    timestamp = NOW + timedelta(seconds=seconds)
    return {
        "message_id": message_id,
        "data": data.encode() if isinstance(data, str) else data,
        "attributes": (
            None if sender is None else {"transaction_id": sender, "source": "test"}
        ),
        "publish_time": timestamp,
        "received_at": timestamp,
    }


def make_transaction(transaction_id: str | None = "t1", **overrides: object) -> dict:
    """Build a typed transaction with the columns of both the silver and stream tables."""
    return {
        "transaction_id": transaction_id,
        "card_id": "0000111122223333",
        "transaction_ts": datetime(2020, 3, 1, 10),
        "amount": 12.5,
        "category": "home",
        "merchant_name": "Corner Shop",
        "customer_dob": date(1980, 5, 5),
        "customer_lat": 30.0,
        "customer_long": -97.0,
        "customer_state": "TX",
        "city_pop": 1000,
        "merchant_lat": 30.5,
        "merchant_long": -97.5,
        "is_fraud": 0,
        "ingestion_timestamp": LOADED_AT,
        "source_file": "raw/train/a.csv",
        "processed_at": NOW,
        "message_id": "m1",
        **overrides,
    }


def make_request(**overrides: object) -> str:
    """Build the JSON payload of a valid scoring request."""
    inputs = {name: make_transaction()[name] for name in schemas.MODEL_INPUTS}
    return json.dumps(inputs | overrides, default=str)
