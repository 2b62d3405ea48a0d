"""Model diagnostics: feature importance, logistic coefficients and the boosting loss curve."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit

from cardsift.functions.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from cardsift.models.model import FraudModel
from cardsift.models.training import Boosting, TrainingSet, train_boosted
from cardsift.operators.ranking import top
from cardsift.operators.shaping import explode_variants
from cardsift.sources.scratch import create_scratch_folder


def _build_report(spark: SparkSession, rows: list[dict[str, object]]) -> DataFrame:
    return explode_variants(spark.range(1, numPartitions=1), rows)


def feature_importance(spark: SparkSession, boosted_model: FraudModel) -> DataFrame:
    """Return each feature's split count, mean gain and cover (mean rows per split) over all trees.

    Gain is the reduction in weighted squared error. Spark normalises it by node weight, which
    would favour spurious splits in small nodes, so it is multiplied by that weight. PySpark does
    not expose tree nodes, so they are read from the saved model's Parquet data.
    """
    model_path = f"{create_scratch_folder(spark, 'trees')}/model"
    boosted_model.classifier.save(model_path)
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .select("nodeData.*")
        .filter("leftChild >= 0")
    )
    split_stats = nodes.groupBy(col("split.featureIndex").alias("slot")).agg(
        F.round(avg(expr("gain * impurityStats[0]")), 5).alias("gain"),
        count("*").alias("split_count"),
        F.round(avg("rawCount"), 5).alias("cover"),
    )
    names = NUMERIC_FEATURES + CATEGORICAL_FEATURES
    lookup = _build_report(
        spark, [{"slot": index, "feature": name} for index, name in enumerate(names)]
    )
    features = lookup.join(split_stats, "slot", "left").fillna(0)
    ranked = top(features, len(names), [desc("gain"), "feature"])
    return ranked.select("feature", "place", "gain", "split_count", "cover")


def logistic_weights(spark: SparkSession, logistic_model: FraudModel) -> DataFrame:
    """Return the intercept and numeric coefficients (log-odds per unit), ranked by magnitude."""
    scale_factors = logistic_model.pipeline.stages[-2].getScalingVec().toArray()
    coefficients = logistic_model.classifier.coefficients.toArray() * scale_factors
    weights = dict(zip(NUMERIC_FEATURES, coefficients.tolist()))
    weights["intercept"] = logistic_model.classifier.intercept
    report = _build_report(
        spark, [{"feature": name, "weight": value} for name, value in weights.items()]
    )
    ranked = top(report, len(weights), [F.abs("weight").desc(), "feature"])
    return ranked.select("feature", "place", F.round("weight", 5).alias("weight"))


def boosting_curve(data: TrainingSet, settings: Boosting = Boosting()) -> DataFrame:
    """Return the class-weighted log loss on the train and eval splits after each tree.

    The first row comes from a single-tree smoke test, which fails fast on unusable training data.
    Early stopping discards the tree that fell short of the minimum improvement. The model is refit
    with the same seed to include it, so a final row with `kept` false shows why training stopped.
    """
    smoke_model = train_boosted(data, replace(settings, max_trees=1))
    full_model = train_boosted(data, settings)
    num_trees = full_model.classifier.getNumTrees
    if num_trees < settings.max_trees:
        full_model = train_boosted(
            data, replace(settings, max_trees=num_trees + 1, min_progress=None)
        )

    def compute_losses(model: FraudModel, split: str) -> list[float]:
        vectors = model.with_vectors(data.rows.filter(col("split") == split))
        # Spark reports twice the usual log loss.
        return [loss / 2 for loss in model.classifier.evaluateEachIteration(vectors)]

    train_losses, eval_losses = (
        compute_losses(smoke_model, s) + compute_losses(full_model, s)[1:]
        for s in ("train", "eval")
    )
    rows = [
        {
            "trees": lit(index + 1).cast("long"),
            "train_loss": train_losses[index],
            "eval_loss": loss,
            "improvement": lit(eval_losses[index - 1] - loss if index else None).cast(
                "double"
            ),
            "kept": index < num_trees,
            "stops_here": index == num_trees - 1,
        }
        for index, loss in enumerate(eval_losses)
    ]
    return _build_report(data.rows.sparkSession, rows)
