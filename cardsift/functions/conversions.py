"""Safe string casts that return null for invalid input instead of raising an error.

Spark's built-in casts are too permissive for amounts and dates (they accept '2.5d', 'NaN' and a bare
'2020'), so each conversion validates the format first. All take the name of a string column.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Every merchant name in the source has this prefix; it is not a fraud indicator.
MERCHANT_PREFIX = "fraud_"

# Possessive quantifiers keep matching linear on values of any length.
_NUMBER = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"
_INTEGER = r" *+[+-]?\d++ *+"
_WHOLE_NUMBER = r" *+[+-]?\d++(?:\.0++)? *+"
_LOOSE_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
_LOOSE_TIMESTAMP = _LOOSE_DATE + r" \d\d?:\d\d?:\d\d?"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIMESTAMP = (
    _ISO_DATE + r"(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
)


def _full_match_sql(name: str, pattern: str) -> str:
    return rf"`{name}` RLIKE r'\A{pattern}\z'"


def _guarded_cast(
    name: str, pattern: str, data_type: str, value_sql: str | None = None
) -> Column:
    value_sql = value_sql or f"`{name}`"
    return expr(
        f"CASE WHEN {_full_match_sql(name, pattern)} THEN try_cast({value_sql} AS {data_type}) END"
    )


def to_number(name: str) -> Column:
    """Parse a finite double with an optional sign and exponent, ignoring surrounding spaces."""
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    finite_sql = f"nanvl(try_cast(`{name}` AS DOUBLE) % double('inf'), NULL)"
    return expr(f"CASE WHEN {_full_match_sql(name, _NUMBER)} THEN {finite_sql} END")


def to_integer(name: str) -> Column:
    """Parse a 64-bit integer from plain digits with an optional sign."""
    return _guarded_cast(name, _INTEGER, "BIGINT")


def to_whole_number(name: str) -> Column:
    """Parse an integer, allowing the all-zero fraction that JSON writers produce ('12.0')."""
    return _guarded_cast(
        name, _WHOLE_NUMBER, "BIGINT", f"substring_index(`{name}`, '.', 1)"
    )


def to_date(name: str) -> Column:
    """Parse a 'yyyy-M-d' date; zero-padding is optional for month and day."""
    return _guarded_cast(name, _LOOSE_DATE, "DATE")


def to_timestamp(name: str) -> Column:
    """Parse a 'yyyy-M-d H:m:s' timestamp; only the year must be zero-padded."""
    return _guarded_cast(name, _LOOSE_TIMESTAMP, "TIMESTAMP")


def to_iso_date(name: str) -> Column:
    """Parse a date in strict 'yyyy-MM-dd' format."""
    return _guarded_cast(name, _ISO_DATE, "DATE")


def to_iso_timestamp(name: str) -> Column:
    """Parse an ISO 8601 date with optional time, seconds, fraction and offset (default UTC)."""
    # Spark only parses an offset after seconds, so insert ':00' when the offset follows minutes.
    with_seconds = (
        f"if(substr(`{name}`, 17, 1) IN ('Z', '+', '-'),"
        f" overlay(`{name}` PLACING ':00' FROM 17 FOR 0), `{name}`)"
    )
    return _guarded_cast(name, _ISO_TIMESTAMP, "TIMESTAMP", with_seconds)


def strip_merchant_prefix(name: str) -> Column:
    """Remove one leading `MERCHANT_PREFIX` from the merchant name, if present."""
    return expr(
        f"if(startswith(`{name}`, '{MERCHANT_PREFIX}'),"
        f" substr(`{name}`, {len(MERCHANT_PREFIX) + 1}), `{name}`)"
    )


# Maps each canonical column to its source field and conversion function.
_CANONICAL_CONVERSIONS = {
    "transaction_id": ("trans_num", col),
    "card_id": ("cc_num", col),
    "transaction_ts": ("trans_date_trans_time", to_timestamp),
    "amount": ("amt", to_number),
    "category": ("category", col),
    "merchant_name": ("merchant", strip_merchant_prefix),
    "customer_dob": ("dob", to_date),
    "customer_lat": ("lat", to_number),
    "customer_long": ("long", to_number),
    "customer_state": ("state", col),
    "city_pop": ("city_pop", to_integer),
    "merchant_lat": ("merch_lat", to_number),
    "merchant_long": ("merch_long", to_number),
}
SOURCE_FIELD = {name: source for name, (source, _) in _CANONICAL_CONVERSIONS.items()}


def canonical_columns() -> dict[str, Column]:
    """Build the 13 typed transaction columns from the string fields of a record or event."""
    return {
        name: convert(source)
        for name, (source, convert) in _CANONICAL_CONVERSIONS.items()
    }
