"""Adapters between SQL expressions and Spark ML linear models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.text import literal


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a `features` vector column assembled from SQL expressions, which must be non-null."""
    return df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(features)})"))
    )


def linear_score_expr(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> str:
    """Return a fitted model's linear predictor as a SQL expression, so that scoring stays in whole-stage codegen."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{literal(weight)} * ({feature})" for weight, feature in zip(weights, features)
    )
    return f"({' + '.join([literal(float(model.intercept)), *terms])})"
