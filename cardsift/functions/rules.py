"""Shared validation rules and the rule sets for batch, streaming and scoring.

The rule sets differ intentionally. Batch keeps any row usable for training, streaming requires
complete events, and scoring also requires a known category and a positive population.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cardsift.functions.conversions import SOURCE_FIELD
from cardsift.schemas import EVENT_FIELDS, MODEL_INPUTS

# The merchant categories that scoring accepts.
CATEGORIES = (
    "entertainment",
    "food_dining",
    "gas_transport",
    "grocery_net",
    "grocery_pos",
    "health_fitness",
    "home",
    "kids_pets",
    "misc_net",
    "misc_pos",
    "personal_care",
    "shopping_net",
    "shopping_pos",
    "travel",
)

_POSITIVE_AMOUNT = "amount > 0"
_DOB_BEFORE_TRANSACTION = "customer_dob < to_date(transaction_ts)"
_COORDINATE_RULES = {
    "customer_lat": "abs(customer_lat) <= 90",
    "customer_long": "abs(customer_long) <= 180",
    "merchant_lat": "abs(merchant_lat) <= 90",
    "merchant_long": "abs(merchant_long) <= 180",
}

# Validation rules for historical rows, keyed by the column that each rule checks.
BATCH_RULES = {
    "transaction_ts": "transaction_ts IS NOT NULL",
    "amount": _POSITIVE_AMOUNT,
    "customer_dob": _DOB_BEFORE_TRANSACTION,
    **_COORDINATE_RULES,
    "is_fraud": "is_fraud IN (0, 1)",
}

_REQUEST_RULES = {
    "transaction_ts": "transaction_ts IS NOT NULL",
    "customer_dob": "customer_dob IS NOT NULL",
    **_COORDINATE_RULES,
    "amount": _POSITIVE_AMOUNT,
    "category": f"category IN {CATEGORIES}",
    "city_pop": "city_pop > 0",
}

# Event columns that are cast from strings, in priority order for reporting cast failures.
_EVENT_CONVERSIONS = (
    "transaction_ts",
    "customer_dob",
    "amount",
    "customer_lat",
    "customer_long",
    "city_pop",
    "merchant_lat",
    "merchant_long",
)


def _violation_sql(rule: str) -> str:
    return f"({rule}) IS NOT TRUE"


def _violation_list_sql(rules: dict[str, str]) -> str:
    violation_exprs = ", ".join(
        f"if({_violation_sql(rule)}, '{name}', NULL)" for name, rule in rules.items()
    )
    return f"nullif(concat_ws(',', {violation_exprs}), '')"


def violates_rule(rule: str) -> Column:
    """Check whether a row violates a rule. Null counts as a violation, so the result is never null."""
    return expr(_violation_sql(rule))


def valid_for_batch() -> Column:
    """Check whether a typed historical row passes every batch rule."""
    return expr(f"({' AND '.join(BATCH_RULES.values())}) IS TRUE")


def missing_event_fields() -> Column:
    """Return a comma-separated list of null or empty required fields, or null if there are none."""
    return expr(_violation_list_sql({name: f"`{name}` != ''" for name in EVENT_FIELDS}))


def event_error() -> Column:
    """Return the error reason for the first streaming rule a typed event violates, or null if valid.

    Requires `is_object`, `missing_fields` and the canonical columns.
    """
    rules = {
        **{
            f"invalid_type:{SOURCE_FIELD[c]}": f"{c} IS NOT NULL"
            for c in _EVENT_CONVERSIONS
        },
        "non_positive_amount": _POSITIVE_AMOUNT,
        "birth_not_before_transaction": _DOB_BEFORE_TRANSACTION,
        **{f"out_of_range:{name}": rule for name, rule in _COORDINATE_RULES.items()},
    }
    branches = " ".join(
        f"WHEN {_violation_sql(rule)} THEN '{reason}'" for reason, rule in rules.items()
    )
    return expr(f"""CASE WHEN NOT is_object THEN 'invalid_json'
            WHEN missing_fields IS NOT NULL THEN 'missing_field:' || missing_fields
            {branches} END""")


def request_violations() -> Column:
    """Return a comma-separated list of invalid fields in a typed scoring request, or null if valid.

    The birth date is compared with the transaction date only if all nine fields are valid.
    """
    invalid_fields = _violation_list_sql(
        {name: _REQUEST_RULES[name] for name in MODEL_INPUTS}
    )
    dob_violation = f"if({_violation_sql(_DOB_BEFORE_TRANSACTION)}, 'birth_not_before_transaction', NULL)"
    return expr(
        f"if(is_object, coalesce({invalid_fields}, {dob_violation}), 'invalid_json')"
    )
