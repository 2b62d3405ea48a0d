"""DuckDB reference SQL for the training data preparation queries."""

from cardsift.queries.inputs_sql import MODEL_INPUTS, SILVER

AGE = """(year(transaction_ts) - year(customer_dob)
    - (strftime(transaction_ts, '%m%d')::INT < strftime(customer_dob, '%m%d')::INT)::INT)"""
_IS_NIGHT = "(hour(transaction_ts) NOT BETWEEN 4 AND 21)"


def select_features(source_sql: str) -> str:
    """Return SQL selecting the transaction ID and nine features from a query of model inputs."""
    return f"""
    SELECT transaction_id, amount, ln(if(amount > 0, amount, NULL)) AS log_amount, category,
        hour(transaction_ts) AS hour, dayofweek(transaction_ts) + 1 AS day_of_week,
        {_IS_NIGHT} AS is_night, {AGE} AS age,
        2 * 6371 * asin(sqrt(if(a > 1, 1, if(a < 0, 0, a)))) AS distance_km, city_pop
    FROM (
        SELECT *, sin(radians(merchant_lat - customer_lat) / 2) ** 2
            + cos(radians(customer_lat)) * cos(radians(merchant_lat))
            * sin(radians(merchant_long - customer_long) / 2) ** 2 AS a
        FROM ({source_sql}))"""


_RANKED = f"""
    SELECT *, row_number() OVER (ORDER BY transaction_ts, transaction_id NULLS FIRST) AS place,
        count(*) OVER () AS n
    FROM ({SILVER})"""
_SPLIT = f"SELECT *, if(5 * place > 4 * n, 'eval', 'train') AS split FROM ({_RANKED})"
_LABELLED_WINDOW = f"""
    WITH ranked AS ({_RANKED})
    SELECT transaction_id, {MODEL_INPUTS}, is_fraud FROM ranked
    WHERE transaction_ts >= (SELECT min(transaction_ts) FROM ranked WHERE 5 * place >= 4 * n)"""

FEATURE_TRANSFORM = select_features(SILVER)

TEMPORAL_SPLIT = (
    f"SELECT transaction_id, transaction_ts, is_fraud, split FROM ({_SPLIT})"
)

CLASS_WEIGHTS = f"""
    SELECT is_fraud, count(*) AS class_rows, sum(count(*)) OVER () / (2 * count(*)) AS weight
    FROM ({_SPLIT}) WHERE split = 'train' GROUP BY 1"""

ENCODE_CATEGORICALS = f"""
    WITH marked AS ({_SPLIT}),
    vocabulary AS (
        SELECT category, row_number() OVER (ORDER BY category) - 1 AS category_index
        FROM marked WHERE split = 'train' AND category IS NOT NULL GROUP BY category)
    SELECT transaction_id, category, category_index, {_IS_NIGHT}::BIGINT AS is_night_index
    FROM marked LEFT JOIN vocabulary USING (category)"""

# All results within the error tolerance of the approximate cutoff.
ACCEPTABLE_CUTOFFS = f"""
    SELECT n AS row_count, transaction_ts AS cutoff_ts
    FROM ({_RANKED}) WHERE abs(place - 0.8 * n) <= 0.001 * n + 1"""

VALIDATION_WINDOW = f"SELECT * EXCLUDE (is_fraud) FROM ({_LABELLED_WINDOW})"

BALANCED_SAMPLE = f"""
    SELECT *,
        row_number() OVER (PARTITION BY is_fraud ORDER BY md5(transaction_id), transaction_id)
            AS place
    FROM ({_LABELLED_WINDOW}) WHERE transaction_id IS NOT NULL QUALIFY place <= 25"""
