"""Parse and validate scoring requests, in batch or streaming mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsift.functions import conversions, rules
from cardsift.operators.payloads import parse_json_fields
from cardsift.operators.shaping import select_without_inlining

# Maps each request field to its type conversion.
_CONVERSIONS = {
    "transaction_id": col,
    "transaction_ts": conversions.to_iso_timestamp,
    "customer_dob": conversions.to_iso_date,
    "customer_lat": conversions.to_number,
    "customer_long": conversions.to_number,
    "merchant_lat": conversions.to_number,
    "merchant_long": conversions.to_number,
    "amount": conversions.to_number,
    "category": col,
    "city_pop": conversions.to_whole_number,
}


def cast_request_fields(
    fields: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Cast string request fields to model input types. Unparseable values become null."""
    typed_cols = {name: convert(name) for name, convert in _CONVERSIONS.items()}
    return select_without_inlining(fields, [*passthrough_cols, "is_object"], typed_cols)


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Return `request_id`, `is_object`, the optional id and the nine inputs, with times in UTC."""
    id_cols = ["request_id"]
    return cast_request_fields(
        parse_json_fields(requests, "body", list(_CONVERSIONS), id_cols), id_cols
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Normalize requests and add `violations`, which is null for requests that can be scored."""
    return normalize_requests(requests).withColumn(
        "violations", rules.request_violations()
    )
