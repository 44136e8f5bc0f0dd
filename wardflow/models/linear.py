"""Linear models that are fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.workspace import materialize_measured

# Keeps the fit well defined when a feature is constant or the classes are perfectly separable.
_L2_PENALTY = 1e-4
# Floating-point sums vary with aggregation order, so round coefficients for reproducible runs.
_ROUNDING_DIGITS = 5


def fit_glm(
    grouped_df: DataFrame,
    features: Sequence[Column],
    *,
    mean: Column,
    weight: Column,
    is_rate: bool = False,
) -> Column | None:
    """Fit a GLM and return an expression that predicts `mean` from `features`.

    Each row of `grouped_df` aggregates `weight` observations. With `is_rate`, the target is a rate
    between 0 and 1 and the model is logistic. Returns None if there is no training data.
    """
    feature_names = [f"feature_{index}" for index in range(len(features))]
    columns = [column.cast("double") for column in (*features, mean, weight)]
    training_df = grouped_df.select(columns).toDF(*feature_names, "label", "weight")
    training_df, label_range = materialize_measured(
        training_df, low=F.min("label"), high=F.max("label")
    )
    if label_range["low"] is None:
        return None
    if label_range["low"] == label_range["high"]:
        return F.lit(label_range["low"])

    regression = GeneralizedLinearRegression(
        family="binomial" if is_rate else "gaussian",
        weightCol="weight",
        regParam=_L2_PENALTY,
        tol=1e-3,
    )
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    model = regression.fit(assembler.transform(training_df))
    score = F.lit(round(model.intercept, _ROUNDING_DIGITS))
    for feature, coefficient in zip(features, model.coefficients.toArray().tolist()):
        score = score + feature.cast("double") * round(coefficient, _ROUNDING_DIGITS)
    return 1 / (1 + F.exp(-score)) if is_rate else score
