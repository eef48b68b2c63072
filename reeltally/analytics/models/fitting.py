"""Linear regression whose result is a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, greatest, lit

# Targets are logarithms, so this is a miss of five percent. Closer rows get no extra weight.
_RESIDUAL_FLOOR = 0.05


def fit_ridge_regression(
    training: DataFrame,
    target: str,
    features: Sequence[str],
    fallback: Column,
    reweightings: int = 0,
) -> Column:
    """Fit ridge regression of one SQL expression on others, and return its prediction.

    A fit is one distributed pass over the normal equations. Each reweighting fits again with less
    weight on the rows that were missed by most, which aims at absolute instead of squared error.
    The prediction is an expression over the same columns, so scoring stays in generated code.
    Any number of rows is fitted; with none, the prediction is ``fallback``.
    """
    summary = training.selectExpr("count(*)", f"stddev_pop({target})", f"avg({target})")
    count, spread, mean = summary.first()
    if count == 0:
        return fallback
    if spread < 1e-6:
        return lit(mean)

    # The penalty weighs about as much as one row, so it steadies a small fit and fades in a large.
    penalty = 1e-4 + 1 / count
    terms = [expr(feature).cast("double") for feature in features]
    weight = lit(1.0)
    for _ in range(reweightings + 1):
        examples = training.select(
            expr(target).alias("label"),
            array_to_vector(array(*terms)).alias("features"),
            weight.alias("weight"),
        )
        model = GeneralizedLinearRegression(regParam=penalty, weightCol="weight").fit(
            examples
        )
        parts = zip(terms, model.coefficients.toArray().tolist(), strict=True)
        prediction = sum(
            (term * factor for term, factor in parts), lit(model.intercept)
        )
        weight = 1 / greatest(F.abs(expr(target) - prediction), lit(_RESIDUAL_FLOOR))
    return prediction


def clamp(value: Column, least: float, most: float) -> Column:
    """``value`` kept within bounds, so that an unusual row cannot be extrapolated to absurdity."""
    return F.least(greatest(value, lit(least)), lit(most))
