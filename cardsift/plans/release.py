"""Model release steps: evaluation report, golden sample, release gate and batch scoring."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardsift.models import explain, scoring
from cardsift.models.model import LABEL, FraudModel
from cardsift.models.registry import Registry
from cardsift.operators import layers, parity, splits
from cardsift.operators.ranking import with_row_index
from cardsift.operators.shaping import explode_variants
from cardsift.session import prepare
from cardsift.sources.files import write_parquet
from cardsift.sources.json_files import read_scoring_json, write_scoring_json
from cardsift.sources.scratch import materialize


def model_report(
    model_folder: str, version: int | None, ml_input: DataFrame
) -> DataFrame:
    """Build an evaluation report for a registered model without retraining or modifying it.

    The report has one `value` per `section` and `item`. It covers metrics on the most recent 20% of
    the data, feature weights or importances, and the highest-scoring transactions.
    """
    spark = ml_input.sparkSession
    labelled_df = layers.select_scoring_input(ml_input, LABEL)
    model = Registry(spark, model_folder).load(version)

    def build_entry(
        section: str, item: Column | str, value_col: str, id_col: Column | None = None
    ) -> dict:
        return {
            "model_version": lit(model.version).cast("long"),
            "model_name": model.kind,
            "section": section,
            "item": lit(item).cast("string"),
            "transaction_id": lit(id_col).cast("string"),
            "value": col(value_col).cast("double"),
        }

    eval_df = splits.temporal_split(labelled_df).filter("split = 'eval'")
    metrics = scoring.compare_models([model], eval_df).drop("model_name")
    top_scored = scoring.top_scored_transactions(
        model, splits.validation_window(labelled_df)
    )
    sections = [
        explode_variants(
            metrics, [build_entry("metric", name, name) for name in metrics.columns]
        ),
        explode_variants(
            top_scored,
            [build_entry("top", col("place"), "fraud_score", col("transaction_id"))],
        ),
    ]
    if model.kind == "logistic":
        features = explain.logistic_weights(spark, model)
    else:
        features = explain.feature_importance(spark, model)
    value_cols = features.drop("feature", "place").columns
    sections.append(
        explode_variants(
            features, [build_entry(name, col("feature"), name) for name in value_cols]
        )
    )
    return reduce(DataFrame.unionByName, sections)


def export_golden_sample(
    model: FraudModel,
    ml_input: DataFrame,
    path: str,
    per_class: int = splits.SAMPLE_PER_CLASS,
) -> None:
    """Write a balanced sample of the validation window as JSON, with scores and features."""
    sample = splits.balanced_sample(splits.validation_window(ml_input), per_class)
    write_scoring_json(scoring.golden_sample(model, sample), path)


def run_release_checks(
    spark: SparkSession,
    model_folder: str,
    sample_folder: str,
    version: int | None = None,
    per_class: int = splits.SAMPLE_PER_CLASS,
) -> DataFrame:
    """Check that a model reproduces the golden features and scores, using only exported files."""
    golden_df = read_scoring_json(spark, sample_folder, scoring.GOLDEN_SAMPLE)
    rescored_df = scoring.rescore(
        Registry(spark, model_folder).load(version), golden_df
    )
    return parity.golden_sample_gate(rescored_df, expected_rows=2 * per_class)


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read scoring requests from JSON Lines files and assign request IDs in file order."""
    lines = (
        prepare(spark)
        .read.text(path)
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS line_serial",
            "value AS body",
        )
    )
    indexed_df = with_row_index(materialize(lines), lines.columns[:3], "request_id")
    return indexed_df.select("request_id", "body")


def score_requests(
    model_folder: str, requests: DataFrame, output_path: str, version: int | None = None
) -> DataFrame:
    """Score requests with a stored model, write the responses to a new folder and return them."""
    model = Registry(requests.sparkSession, model_folder).load(version)
    return write_parquet(scoring.answer_requests(model, requests), output_path)
