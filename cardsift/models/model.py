"""A trained model: feature definitions, vocabulary and classifier in one Spark pipeline."""

from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp

from cardsift.schemas import MODEL_FEATURES, MODEL_INPUTS

LABEL = "is_fraud"
# Factor that converts each classifier's raw margin to the log-odds of fraud.
_LOG_ODDS_PER_MARGIN = {"logistic": 1, "boosted": 2}


@dataclass(frozen=True)
class FraudModel:
    """Scores any batch or streaming DataFrame with the nine input columns, entirely in the JVM.

    The first stage of the pipeline computes the features and the last one is the classifier.
    `version` is set on models that were loaded from a registry.
    """

    kind: str
    pipeline: PipelineModel
    version: int | None = None

    @property
    def name(self) -> str:
        return self.kind if self.version is None else f"{self.kind} v{self.version}"

    @property
    def classifier(self) -> Model:
        return self.pipeline.stages[-1]

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add this model's nine feature columns, each prefixed with `f_`."""
        return (
            self.pipeline.stages[0]
            .transform(df)
            .select(*df.columns, *MODEL_FEATURES.names)
        )

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Apply all preprocessing stages, adding intermediate columns and the `features` vector."""
        return PipelineModel(self.pipeline.stages[:-1]).transform(df)

    def score(self, df: DataFrame, output_col: str = "fraud_score") -> DataFrame:
        """Add the fraud probability. It suits ranking, but class weighting leaves it uncalibrated.

        The pipeline uses only the nine inputs. Other columns, including labels, pass through.
        """
        inputs = df.selectExpr(*MODEL_INPUTS, "struct(*) AS passing")
        # Spark computes its probability as 1 - P(other class), which rounds tiny scores to zero.
        log_odds = vector_to_array("rawPrediction")[1] * _LOG_ODDS_PER_MARGIN[self.kind]
        score = (1 / (1 + exp(-log_odds))).alias(output_col)
        return self.pipeline.transform(inputs).select("passing.*", score)
