"""DuckDB reference SQL for the deployed model queries."""

from cardsift.queries import inputs_sql as sql
from cardsift.queries.inputs_sql import FRAUDS, count_where
from cardsift.queries.training_sql import select_features

SERVED_SCORES = f"""
    SELECT transaction_id, model_name, backend,
        if(p BETWEEN 0 AND 1, p, NULL) AS fraud_score, {sql.utc("scored_at")} AS scored_at
    FROM (
        SELECT *, list_filter(class_probs, lambda c: c.label = '1')[1].prob AS p
        FROM score_log WHERE transaction_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id, model_name, backend
            ORDER BY scored_at DESC, reply_id DESC) = 1)"""

LATE_LABEL_MERGE = f"""
    SELECT transaction_id, is_fraud, {sql.utc("labelled_at")} AS labelled_at
    FROM late_labels WHERE transaction_id IS NOT NULL AND is_fraud IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY labelled_at DESC, is_fraud DESC) = 1"""

_DECISIONS = f"""
    SELECT model_name, transaction_id, fraud_score, scored_at,
        if(fraud_score >= 0.3, 'FRAUD', 'LEGIT') AS decision, is_fraud,
        (fraud_score >= 0.3) = (is_fraud = 1) AS hit
    FROM ({SERVED_SCORES}) LEFT JOIN ({LATE_LABEL_MERGE}) USING (transaction_id)
    WHERE backend = 'warehouse' AND fraud_score IS NOT NULL"""

LABELLED_DECISIONS = f"SELECT * FROM ({_DECISIONS}) WHERE is_fraud IS NOT NULL"

SERVED_MODEL_METRICS = f"""
    SELECT model_name, row_count, frauds, tp / nullif(frauds, 0) AS recall,
        tp / nullif(tp + fp, 0) AS precision, 2 * tp / nullif(tp + fp + frauds, 0) AS f1,
        (fraud_ranks - frauds * (frauds + 1) / 2) / nullif(frauds * (row_count - frauds), 0)
            AS roc_auc,
        (row_count - fp - (frauds - tp)) / row_count AS accuracy
    FROM (
        SELECT model_name, count(*) AS row_count, {FRAUDS} AS frauds,
            {count_where("is_fraud = 1 AND fraud_score >= 0.5")} AS tp,
            {count_where("is_fraud = 0 AND fraud_score >= 0.5")} AS fp,
            sum(mid_rank * is_fraud) AS fraud_ranks
        FROM (
            SELECT *, rank() OVER (PARTITION BY model_name ORDER BY fraud_score)
                + (count(*) OVER (PARTITION BY model_name, fraud_score) - 1) / 2 AS mid_rank
            FROM ({LABELLED_DECISIONS}))
        GROUP BY 1)"""

CONFUSION_MATRIX = f"""
    SELECT model_name, label::BIGINT AS is_fraud,
        {count_where("truth = label AND fraud_score < 0.5")} AS predicted_legit,
        {count_where("truth = label AND fraud_score >= 0.5")} AS predicted_fraud
    FROM (
        SELECT model_name, fraud_score, is_fraud AS truth, unnest([0, 1]) AS label
        FROM ({LABELLED_DECISIONS}))
    GROUP BY model_name, label"""

ROC_CURVE = f"""
    SELECT DISTINCT model_name, fraud_score AS threshold,
        (sum(is_fraud) OVER above)::BIGINT AS true_positives,
        (sum(1 - is_fraud) OVER above)::BIGINT AS false_positives,
        true_positives / nullif(sum(is_fraud) OVER whole, 0) AS recall,
        false_positives / nullif(sum(1 - is_fraud) OVER whole, 0) AS false_positive_rate
    FROM ({LABELLED_DECISIONS})
    WINDOW whole AS (PARTITION BY model_name),
        above AS (PARTITION BY model_name ORDER BY fraud_score DESC)"""

DECISION_BANDS = f"""
    WITH cuts AS (
        SELECT model_name, min(threshold) FILTER (WHERE false_positive_rate <= 0.01) AS block,
            min(threshold) FILTER (WHERE false_positive_rate <= 0.05) AS review
        FROM ({ROC_CURVE}) GROUP BY 1),
    banded AS (
        SELECT model_name, is_fraud, CASE WHEN fraud_score >= block THEN 'block'
            WHEN fraud_score >= review THEN 'review' ELSE 'approve' END AS band
        FROM ({LABELLED_DECISIONS}) JOIN cuts USING (model_name))
    SELECT model_name, band, min_score, count(is_fraud) AS transactions, {FRAUDS} AS frauds
    FROM (
        SELECT model_name, unnest(['block', 'review', 'approve']) AS band,
            unnest([block, review, 0]) AS min_score
        FROM cuts)
    LEFT JOIN banded USING (model_name, band) GROUP BY 1, 2, 3"""

DAILY_MODEL_METRICS = f"""
    SELECT *, caught / nullif(frauds, 0) AS recall,
        caught / nullif(caught + false_alarms, 0) AS precision
    FROM (
        SELECT model_name, scored_at::DATE AS score_date, count(*) AS scored,
            {count_where("decision = 'FRAUD'")} AS flagged, count(is_fraud) AS labelled,
            {FRAUDS} AS frauds, {count_where("hit AND is_fraud = 1")} AS caught,
            {count_where("NOT hit AND is_fraud = 0")} AS false_alarms
        FROM ({_DECISIONS}) GROUP BY 1, 2)"""

LIVE_FRAUD_ANALYTICS = f"""
    SELECT origin, category, hour, count(*) AS transactions, count(is_fraud) AS labelled,
        {FRAUDS} AS frauds, {sql.rounded(f"100 * {FRAUDS}", "count(is_fraud)", 4)} AS fraud_rate_pct
    FROM (
        SELECT origin, category, hour(transaction_ts) AS hour,
            if(origin = 'batch', u.is_fraud, l.is_fraud) AS is_fraud
        FROM ({sql.UNIFIED}) u LEFT JOIN ({LATE_LABEL_MERGE}) l USING (transaction_id))
    GROUP BY 1, 2, 3"""


def _feature_parity_sql(
    name: str, mismatch_expr: str, diff_expr: str = "NULL::DOUBLE"
) -> str:
    return f"""
    SELECT '{name}' AS feature, count(matched) AS compared, count(*) - count(matched) AS unmatched,
        {count_where(f"matched AND ({mismatch_expr})")} AS mismatches,
        round(max({diff_expr}), 6) AS max_difference
    FROM paired"""


def _numeric_parity_sql(name: str) -> str:
    finite_expr = f"isfinite({name}::DOUBLE + f_{name})"
    diff_expr = f"abs({name}::DOUBLE - f_{name})"
    mismatch_expr = f"({name} IS NULL) <> (f_{name} IS NULL) OR NOT {finite_expr} OR {diff_expr} >= 0.000001"
    return _feature_parity_sql(
        name, mismatch_expr, f"if({finite_expr}, {diff_expr}, NULL)"
    )


_FEATURE_PARITY_QUERIES = [
    *map(
        _numeric_parity_sql,
        "amount log_amount hour day_of_week age distance_km city_pop".split(),
    ),
    _feature_parity_sql("category", "category IS DISTINCT FROM f_category"),
    _feature_parity_sql(
        "is_night", "is_night::VARCHAR IS DISTINCT FROM lower(f_is_night)"
    ),
]

FEATURE_PARITY = f"""
    WITH paired AS (
        SELECT * FROM feature_log
        LEFT JOIN (SELECT *, true AS matched FROM ({select_features(sql.select_first_arrivals(sql.LIVE))}))
            USING (transaction_id))
    SELECT *, compared > 0 AND mismatches = 0 AS passed
    FROM ({" UNION ALL ".join(_FEATURE_PARITY_QUERIES)})"""

_BACKEND_PAIRS = f"""
    WITH served AS ({SERVED_SCORES})
    SELECT model_name, transaction_id, w.backend AS warehouse, e.backend AS embedded,
        w.fraud_score AS warehouse_score, e.fraud_score AS embedded_score,
        abs(w.fraud_score - e.fraud_score) AS difference
    FROM (FROM served WHERE backend = 'warehouse') w
    FULL JOIN (FROM served WHERE backend = 'embedded') e USING (model_name, transaction_id)"""

SCORE_PARITY = f"""
    SELECT *, unmatched_ids = 0 AND invalid_scores = 0 AND out_of_tolerance = 0 AS passed
    FROM (
        SELECT model_name, count(warehouse) AS warehouse_ids, count(embedded) AS embedded_ids,
            {count_where("warehouse IS NULL OR embedded IS NULL")} AS unmatched_ids,
            {count_where("warehouse IS NOT NULL AND warehouse_score IS NULL")}
                + {count_where("embedded IS NOT NULL AND embedded_score IS NULL")}
                AS invalid_scores,
            max(difference) AS max_difference,
            {count_where("difference >= 0.0001")} AS out_of_tolerance
        FROM ({_BACKEND_PAIRS}) GROUP BY 1)"""

WORST_MISMATCHES = f"""
    WITH pairs AS (
        SELECT *, max(difference) OVER (PARTITION BY model_name) AS worst
        FROM ({_BACKEND_PAIRS}) WHERE difference IS NOT NULL)
    SELECT model_name, 'largest' AS listing,
        row_number() OVER (PARTITION BY model_name ORDER BY difference DESC, transaction_id)
            AS place,
        transaction_id, warehouse_score, embedded_score, difference
    FROM pairs QUALIFY place <= 5
    UNION ALL
    SELECT model_name, 'by_score',
        row_number() OVER (PARTITION BY model_name ORDER BY warehouse_score DESC, transaction_id)
            AS place,
        transaction_id, warehouse_score, embedded_score, difference
    FROM pairs WHERE difference >= 0.0001 OR worst < 0.0001 QUALIFY place <= 15"""
