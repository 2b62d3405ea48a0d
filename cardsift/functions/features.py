"""Single source of truth for the nine model features.

Features are SQL strings so they can be stored with every trained model. Date and time parts use
epoch arithmetic, so a saved model gives the same scores regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371
NIGHT_FIRST_HOUR = 22
NIGHT_LAST_HOUR = 3

_HOUR = "(pmod(unix_seconds(transaction_ts), 86400) DIV 3600)"
_DAY = "date_from_unix_date(int(floor(unix_seconds(transaction_ts) / 86400)))"


def _is_night(hour: str) -> str:
    return f"({hour} >= {NIGHT_FIRST_HOUR} OR {hour} <= {NIGHT_LAST_HOUR})"


def _age(as_of: str, dob: str) -> str:
    # Comparing month and day as one number puts a 29 February birthday on 1 March in non-leap years.
    before_birthday = (
        f"month({as_of}) * 100 + day({as_of}) < month({dob}) * 100 + day({dob})"
    )
    return f"bigint(year({as_of}) - year({dob}) - int({before_birthday}))"


def _haversine_km(lat1: str, long1: str, lat2: str, long2: str) -> str:
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({long2} - {long1}) / 2), 2))"
    )
    # Clamp `a` to [0, 1] to absorb rounding error. Unlike least and greatest, CASE preserves nulls.
    a = f"(CASE WHEN {a} > 1 THEN 1 WHEN {a} < 0 THEN 0 ELSE {a} END)"
    return f"2 * {EARTH_RADIUS_KM} * atan2(sqrt({a}), sqrt(1 - {a}))"


FEATURE_SQL = {
    "amount": "amount",
    "log_amount": "ln(amount)",
    "category": "category",
    "hour": _HOUR,
    "day_of_week": f"bigint(dayofweek({_DAY}))",
    "is_night": _is_night(_HOUR),
    "age": _age(_DAY, "customer_dob"),
    "distance_km": _haversine_km(
        "customer_lat", "customer_long", "merchant_lat", "merchant_long"
    ),
    "city_pop": "city_pop",
}
FEATURES = tuple(FEATURE_SQL)
CATEGORICAL_FEATURES = ("is_night", "category")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)


def feature(name: str) -> Column:
    """Compute the named feature from the model inputs. Return null if a required input is null."""
    return expr(FEATURE_SQL[name])


def is_night(hour_col: str) -> Column:
    """Check whether the hour of day in `hour_col` falls within night hours."""
    return expr(_is_night(f"`{hour_col}`"))
