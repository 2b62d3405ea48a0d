"""Queries for training data preparation, model training, evaluation and explainability."""

from pyspark.sql import DataFrame, SparkSession

from cardsift import schemas
from cardsift.models import explain, scoring, training
from cardsift.models.model import LABEL, FraudModel
from cardsift.models.registry import Registry
from cardsift.operators import encoding, metrics, splits
from cardsift.queries import inputs
from cardsift.sources import tables
from cardsift.sources.datasets import read_table
from cardsift.sources.lake import Lake
from cardsift.sources.scratch import create_scratch_folder

_SPLIT_KEY = ["transaction_id", "transaction_ts"]


def feature_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine model features for every silver row.

    Uses the same feature definitions that are persisted with the models.
    """
    return encoding.feature_table(inputs.silver(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the latest 20% of silver rows to evaluation and the rest to training.

    A random split would leak future data into training.
    """
    return splits.temporal_split(
        inputs.materialize_silver(spark, data_dir, [*_SPLIT_KEY, LABEL])
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance fraudulent and legitimate training rows."""
    return splits.class_weights(
        temporal_split(spark, data_dir).filter("split = 'train'")
    )


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the category vocabulary of the training split and encode all rows with it.

    Categories unseen in training are treated as missing, as they are at scoring time.
    """
    split_df = splits.temporal_split(
        inputs.materialize_silver(spark, data_dir, [*_SPLIT_KEY, "category"])
    )
    vocabulary = Lake.scratch(spark).table(tables.VOCABULARY)
    vocabulary.replace(encoding.category_vocabulary(split_df.filter("split = 'train'")))
    return encoding.encode_categoricals(split_df, vocabulary.read())


def validation_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the timestamp at which the latest 20% of the history starts."""
    return splits.approximate_cutoff(inputs.silver(spark, data_dir, ["transaction_ts"]))


def validation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20% of the history as unlabelled scoring input."""
    return splits.validation_window(
        inputs.materialize_silver(spark, data_dir, schemas.SCORING_INPUT.names)
    )


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 rows per class from the validation window.

    Fraud is so rare that an unstratified sample of this size would often contain none.
    """
    return splits.balanced_sample(
        splits.validation_window(inputs.materialize_silver(spark, data_dir))
    )


def _load_training_set(spark: SparkSession, data_dir: str) -> training.TrainingSet:
    return training.training_set(inputs.materialize_silver(spark, data_dir))


def _store_and_score(
    spark: SparkSession, model: FraudModel, eval_df: DataFrame
) -> DataFrame:
    Registry(spark, create_scratch_folder(spark, "models")).export(model)
    return model.score(eval_df).select("transaction_id", LABEL, "fraud_score")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export the logistic model, then score the evaluation split.

    This is the interpretable baseline that the boosted model must outperform.
    """
    training_set = _load_training_set(spark, data_dir)
    return _store_and_score(
        spark, training.train_logistic(training_set), training_set.held_out
    )


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export the boosted model, then score the evaluation split.

    This is the model used for all scoring.
    """
    training_set = _load_training_set(spark, data_dir)
    return _store_and_score(
        spark, training.train_boosted(training_set), training_set.held_out
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models using the same training and evaluation splits.

    Prefer recall and precision: always predicting legitimate already gives high accuracy.
    """
    training_set = _load_training_set(spark, data_dir)
    models = [
        training.train_logistic(training_set),
        training.train_boosted(training_set),
    ]
    return scoring.compare_models(models, training_set.held_out)


def boosted_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's loss after each tree and the early stopping point."""
    return explain.boosting_curve(_load_training_set(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's feature importance by gain, split count and cover."""
    return explain.feature_importance(
        spark, training.train_boosted(_load_training_set(spark, data_dir))
    )


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the logistic baseline, largest first."""
    return explain.logistic_weights(
        spark, training.train_logistic(_load_training_set(spark, data_dir))
    )


def predict_top_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 top-scoring transactions in the validation window, with decision and outcome."""
    silver_df = inputs.materialize_silver(spark, data_dir)
    model = training.train_boosted(training.training_set(silver_df))
    return scoring.top_scored_transactions(model, splits.validation_window(silver_df))


def holdout_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the out-of-time holdout with the deployed boosted model and return the stored scores.

    The holdout is never used for training, vocabularies or early stopping.
    """
    model = inputs.deployed(spark, data_dir).load()
    table = Lake.scratch(spark).table(tables.HOLDOUT_SCORES)
    table.replace(
        scoring.score_holdout(
            model, read_table(spark, data_dir, "holdout_transactions")
        )
    )
    return table.read()


def holdout_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models on the out-of-time holdout, which is not used even for early stopping."""
    training_set = _load_training_set(spark, data_dir)
    models = [
        training.train_logistic(training_set),
        training.train_boosted(training_set),
    ]
    holdout_df = scoring.valid_holdout(
        read_table(spark, data_dir, "holdout_transactions")
    )
    return scoring.compare_models(models, holdout_df)


def validation_decision_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive block, review and approve thresholds from a new boosted model's evaluation scores."""
    training_set = _load_training_set(spark, data_dir)
    scored_df = scoring.scores_by_model(
        [training.train_boosted(training_set)], training_set.held_out
    )
    return metrics.decision_bands(scored_df)
