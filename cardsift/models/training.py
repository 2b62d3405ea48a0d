"""Train the logistic baseline and the boosted trees on the same rows, features and weights."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import (
    ElementwiseProduct,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cardsift.functions.exact import integer_sum
from cardsift.functions.features import FEATURE_SQL, NUMERIC_FEATURES
from cardsift.functions.scores import fraud_count
from cardsift.models.model import LABEL, FraudModel
from cardsift.operators import encoding, splits
from cardsift.operators.layers import select_scoring_input
from cardsift.sources.scratch import checkpoint, materialize

# Training makes hundreds of passes over the data, so overhead would dominate very small tasks.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 2_000_000
_SMALL_TASKS = 64


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted trees.

    Training stops at the first tree whose relative improvement in validation loss is below
    `min_progress`; None disables early stopping. A large minimum leaf size prevents overfitting to
    individual fraud rows, which have high class weights.
    """

    max_trees: int = 50
    max_depth: int = 8
    subsample: float = 0.85
    learning_rate: float = 0.3
    min_progress: float | None = 0.01
    min_leaf_rows: int = 200
    bins: int = 64
    seed: int = 7


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with `split` and class `weight` columns, plus 'train' split statistics."""

    rows: DataFrame
    train_rows: int
    categories: list[str]
    typical_city_pop: int
    largest_amount: float

    @property
    def held_out(self) -> DataFrame:
        """The id, input and label columns of the 'eval' split."""
        return select_scoring_input(self.rows.filter("split = 'eval'"), LABEL)


def training_set(
    ml_input: DataFrame, eval_fraction: Fraction = splits.EVAL_SHARE
) -> TrainingSet:
    """Split the stored model input by time, add class weights and build the category vocabulary.

    Raises an error if the training split lacks either class or the vocabulary is too large.
    """
    df = splits.temporal_split(select_scoring_input(ml_input, LABEL), eval_fraction)
    category_stats = (
        df.filter("split = 'train'")
        .groupBy("category")
        .agg(
            count("*").alias("rows"),
            fraud_count().alias("frauds"),
            count("city_pop").alias("cities"),
            integer_sum(col("city_pop")).alias("people"),
            F.max("amount").alias("largest"),
        )
    )
    category_stats = materialize(category_stats)
    train_rows, fraud_rows, mean_city_pop, max_amount = category_stats.selectExpr(
        "sum(rows)",
        "sum(frauds)",
        "coalesce(sum(people) DIV nullif(sum(cities), 0), 0)",
        "max(largest)",
    ).first()
    if not fraud_rows or fraud_rows == train_rows:
        raise ValueError(
            "training needs both frauds and honest purchases among its rows"
        )
    categories = encoding.vocabulary_for_model(category_stats)

    # Subsampling and binning depend on partitioning and row order. Deriving both from the data
    # alone makes training reproducible on any cluster, even when a lost partition is reread.
    weight = (
        train_rows
        / 2
        / when(col(LABEL) == 1, fraud_rows).otherwise(train_rows - fraud_rows)
    )
    df = df.withColumn("weight", weight).repartition(
        _task_count(train_rows), "transaction_id"
    )
    df = checkpoint(df.sortWithinPartitions("transaction_id"))
    return TrainingSet(df, train_rows, categories, mean_city_pop, max_amount)


def train_logistic(data: TrainingSet, regularization: float = 1e-5) -> FraudModel:
    """Fit the class-weighted logistic regression baseline on the training split only."""
    # With standardization, one extreme amount could cause `log_amount` to be regularised away.
    classifier = LogisticRegression(
        regParam=regularization, standardization=False, tol=1e-5
    )
    model = _fit("logistic", classifier, data, linear=True)
    # Clear the training summary, which references the SparkSession. Otherwise it is serialised
    # with every scoring task, which fails once that session has collected an Observation.
    no_summary = getattr(data.rows.sparkSession._jvm, "scala.Option").empty()
    model.classifier._java_obj.setSummary(no_summary)
    return model


def train_boosted(data: TrainingSet, settings: Boosting = Boosting()) -> FraudModel:
    """Fit class-weighted gradient-boosted trees. The eval split is used only for early stopping."""
    classifier = GBTClassifier(
        maxIter=settings.max_trees,
        maxDepth=settings.max_depth,
        subsamplingRate=settings.subsample,
        stepSize=settings.learning_rate,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=max(settings.bins, len(data.categories) + 1),
        seed=settings.seed,
    )
    early_stopping = settings.min_progress is not None
    if early_stopping:
        classifier.setParams(
            validationIndicatorCol="held_out", validationTol=settings.min_progress
        )
    return _fit("boosted", classifier, data, linear=False, with_held_out=early_stopping)


def _fit(
    kind: str,
    classifier: Estimator,
    data: TrainingSet,
    linear: bool,
    with_held_out: bool = False,
) -> FraudModel:
    """Fit the pipeline. The feature vector order is numeric features, is_night, then category."""
    columns = {f"f_{name}": sql for name, sql in FEATURE_SQL.items()}
    overrides = {
        "city_pop": f"coalesce(city_pop, {data.typical_city_pop}L)",
        # Spark rejects empty labels and empty vocabularies, hence the "=" prefix and "none" below.
        "category": "'=' || category",
    }
    columns |= {f"adapted_{name}": sql for name, sql in overrides.items()}
    projection = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    labels = [f"={category}" for category in data.categories] or ["none"]
    stages = [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        StringIndexerModel.from_labels(
            labels, "adapted_category", "category_index", "keep"
        ),
    ]
    if linear:
        stages.append(
            OneHotEncoder(inputCol="category_index", outputCol="category_flags")
        )
    input_cols = [
        f"adapted_{name}" if name in overrides else f"f_{name}"
        for name in NUMERIC_FEATURES
    ]
    input_cols += ["f_is_night", "category_flags" if linear else "category_index"]
    # Keep rows with nulls so that one incomplete row cannot fail the whole job.
    stages.append(
        VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )
    )
    if linear:
        # Squaring an extreme amount would overflow. Scaling by a constant does not affect scores.
        unit_factors = [1.0] * (len(input_cols) - 2 + len(labels))
        factors = [1 / max(data.largest_amount, 1.0), *unit_factors]
        stages[-1].setOutputCol("unscaled")
        scaler = ElementwiseProduct(
            scalingVec=factors, inputCol="unscaled", outputCol="features"
        )
        stages.append(scaler)
    feature_pipeline = Pipeline(stages=stages).fit(data.rows.filter("split = 'train'"))

    # Spark does not push filters down through the assembler, so filter first. Otherwise every
    # pass over one split would build the vectors for both.
    def vectorize(split: str) -> DataFrame:
        split_df = feature_pipeline.transform(data.rows.filter(col("split") == split))
        return split_df.withColumn("held_out", lit(split == "eval"))

    df = (
        vectorize("train").union(vectorize("eval"))
        if with_held_out
        else vectorize("train")
    )
    fitted = classifier.setLabelCol(LABEL).setWeightCol("weight").fit(df)
    return FraudModel(kind, PipelineModel([*feature_pipeline.stages, fitted]))


def _task_count(row_count: int) -> int:
    small_task_count = min(_SMALL_TASKS, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    return max(small_task_count, math.ceil(row_count / _MAX_ROWS_PER_TASK))
