"""Logistic regression over a few named columns, scored as a native column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_L2_PENALTY = 0.01
_MAX_ITERATIONS = 30


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "Logistic":
        """Fit to a boolean ``label_col``. If either class is missing, predict the smoothed base rate."""
        positives, negatives = train_df.agg(
            F.count_if(label_col), F.count_if(~F.col(label_col))
        ).first()
        if not positives or not negatives:
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        vectors = train_df.select(
            array_to_vector(F.array(*feature_cols)).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(
            regParam=_L2_PENALTY, maxIter=_MAX_ITERATIONS, tol=1e-4
        ).fit(vectors)
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        logit = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-logit))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        coefficients = {"intercept": self.intercept, **self.weights}
        return spark.range(1, numPartitions=1).select(
            [F.lit(v).alias(name) for name, v in coefficients.items()]
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Logistic":
        """Deserialize a model from the output of :meth:`to_frame`."""
        coefficients = df.first().asDict()
        return cls(coefficients.pop("intercept"), coefficients)
