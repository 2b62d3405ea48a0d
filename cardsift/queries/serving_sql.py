"""DuckDB reference SQL for the scoring request queries."""

from cardsift.queries import inputs_sql as sql

_REQUEST_FIELDS = ["transaction_id", *sql.MODEL_INPUTS.replace(",", " ").split()]
_VALIDATION_RULES = {
    "transaction_ts": "transaction_ts IS NOT NULL",
    "customer_dob": "customer_dob IS NOT NULL",
    **{name: sql.BATCH_RULES[name] for name in _REQUEST_FIELDS[3:8]},
    "category": """category IN ('entertainment', 'food_dining', 'gas_transport', 'grocery_net',
        'grocery_pos', 'health_fitness', 'home', 'kids_pets', 'misc_net', 'misc_pos',
        'personal_care', 'shopping_net', 'shopping_pos', 'travel')""",
    "city_pop": "city_pop > 0",
}


def _normalize_requests(requests: str) -> str:
    dob_expr = sql.parse_timestamp("customer_dob", r"\d{4}-\d\d-\d\d", "%Y-%m-%d")
    numeric_exprs = ", ".join(
        f"{sql.number(name)} AS {name}" for name in _REQUEST_FIELDS[3:8]
    )
    city_pop_expr = sql.parse_integer("city_pop", fraction=r"(\.0+)?")
    return f"""
    SELECT request_id, is_object, transaction_id,
        {sql.parse_iso_timestamp("transaction_ts")} AS transaction_ts, ({dob_expr})::DATE AS customer_dob,
        {numeric_exprs}, category, {city_pop_expr} AS city_pop
    FROM ({sql.parse_json_fields(requests, _REQUEST_FIELDS)})"""


def validate_requests(requests: str) -> str:
    """Return SQL computing `accepted` and `violations` for rows with `request_id` and `body`."""
    violation_exprs = ", ".join(
        f"if(coalesce({rule}, false), NULL, '{name}')"
        for name, rule in _VALIDATION_RULES.items()
    )
    return f"""
    SELECT request_id, violations IS NULL AS accepted, violations
    FROM (
        SELECT request_id, CASE
            WHEN NOT is_object THEN 'invalid_json'
            WHEN concat_ws(',', {violation_exprs}) <> '' THEN concat_ws(',', {violation_exprs})
            WHEN customer_dob >= transaction_ts::DATE THEN 'birth_not_before_transaction'
            END AS violations
        FROM ({_normalize_requests(requests)}))"""


REQUEST_NORMALIZE = _normalize_requests("score_requests")

REQUEST_VALIDATE = validate_requests("score_requests")
