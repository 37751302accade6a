"""Generalized linear models that handle missing features and score with a plain column expression."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# A small L2 penalty keeps the fit well defined under collinearity or perfect separation.
_RIDGE = 1e-3
_TOLERANCE = 1e-3
_MAX_STEPS = 100

# Target amount of training data per task, in doubles (32 MB).
_VALUES_PER_TASK = 4_000_000

OutlierBounds = dict[str, tuple[float, float]]

_INVERSE_LINKS = {
    "gaussian": lambda score: score,
    "poisson": F.exp,
    "binomial": lambda score: 1 / (1 + F.exp(-score)),
}


@dataclass(frozen=True)
class Term:
    """A feature's contribution to the linear predictor: `slope` times its value, or `if_missing` when it is null."""

    slope: float
    if_missing: float


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. Predictions are never null and are clipped to the range of the training labels."""

    family: str
    lowest: float
    highest: float
    intercept: float
    terms: dict[str, Term]
    fences: OutlierBounds

    def prediction(self) -> Column:
        """Return an expression that computes the expected label from the feature columns."""
        contributions = [
            F.coalesce(
                _outliers_to_null(name, self.fences) * term.slope,
                F.lit(term.if_missing),
            )
            for name, term in self.terms.items()
        ]
        expected = _INVERSE_LINKS[self.family](
            sum(contributions, F.lit(self.intercept))
        )
        return F.least(F.greatest(expected, F.lit(self.lowest)), F.lit(self.highest))


def _compute_outlier_bounds(
    training_df: DataFrame, features: Sequence[str]
) -> OutlierBounds:
    """Return each feature's 1st to 99th percentile range, extended by its width on both sides.

    Features whose two percentiles are equal are omitted.
    """
    percentiles = training_df.agg(
        F.count("*"), *[F.percentile_approx(name, [0.01, 0.99]) for name in features]
    ).first()
    ranges = {
        name: bounds
        for name, bounds in zip(features, percentiles[1:])
        if bounds and bounds[0] < bounds[1]
    }
    return {
        name: (2 * low - high, 2 * high - low) for name, (low, high) in ranges.items()
    }


def _outliers_to_null(name: str, bounds: OutlierBounds) -> Column:
    return (
        F.when(F.col(name).between(*bounds[name]), F.col(name))
        if name in bounds
        else F.col(name)
    )


def _repartition_by_size(rows: DataFrame, num_values: int) -> DataFrame:
    """Repartition evenly, scaling the partition count with `num_values`, the number of doubles after vectorization.

    A vectorized row is over ten times its size in Parquet, so the input partitions would be too large to cache.
    """
    num_partitions = math.ceil(num_values / _VALUES_PER_TASK)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism)
    )


def _fit_centred(
    rows: DataFrame,
    model: LinearModel,
    means: dict[str, float],
    nullable_features: list[str],
    weight: Column,
) -> LinearModel:
    """Fit on mean-centred features, adding a missing-value indicator for each of `nullable_features`."""
    centred = [
        F.coalesce(F.col(name) - mean, F.lit(0.0)) for name, mean in means.items()
    ]
    vector = array_to_vector(
        F.array(
            *centred,
            *[F.col(name).isNull().cast("double") for name in nullable_features],
        )
    )
    training_df = rows.select(
        "label", vector.alias("features"), weight.alias("weight")
    ).persist()
    try:
        estimator = GeneralizedLinearRegression(
            family=model.family,
            weightCol="weight",
            regParam=_RIDGE,
            tol=_TOLERANCE,
            maxIter=_MAX_STEPS,
        )
        fitted = estimator.fit(training_df)
        if fitted.summary.numIterations >= _MAX_STEPS:
            # Under perfect separation a coefficient diverges, but the predictions remain usable.
            log.warning(
                "the %s fit hasn't settled after %d steps", model.family, _MAX_STEPS
            )
    finally:
        training_df.unpersist()
    coefficients = fitted.coefficients.toArray().tolist()
    slopes = dict(zip(means, coefficients))
    null_effects = dict(zip(nullable_features, coefficients[len(means) :]))
    terms = {
        name: Term(slope, slope * means[name] + null_effects.get(name, 0.0))
        for name, slope in slopes.items()
    }
    return replace(
        model,
        intercept=fitted.intercept - sum(slopes[name] * means[name] for name in means),
        terms=terms,
    )


def fit_linear(
    training_df: DataFrame,
    label: Column,
    features: Sequence[str],
    family: str,
    default: float,
    robust: bool = False,
) -> LinearModel:
    """Fit a "gaussian", "poisson" or "binomial" model in a few passes over the full training set.

    Feature values far outside the training distribution are treated as missing, so that no single row can skew the
    fit. Labels are used as is.

    Args:
        training_df: Training data, which should be cheap to scan repeatedly.
        features: Names of nullable columns of finite doubles.
        default: The prediction to use if the training set is empty.
        robust: Refit with Huber weights to downweight rows with large residuals in the first fit.
    """
    bounds = _compute_outlier_bounds(training_df, features)
    inlier_columns = [_outliers_to_null(name, bounds).alias(name) for name in features]
    df = training_df.select(label.cast("double").alias("label"), *inlier_columns)
    statistics = [
        F.struct(F.count(name), F.min(name), F.max(name), F.avg(name)).alias(name)
        for name in df.columns
    ]
    summary = df.agg(*statistics).first().asDict()

    num_rows, label_min, label_max, label_mean = summary.pop("label")
    means = {
        name: mean
        for name, (count, low, high, mean) in summary.items()
        if count and low < high
    }
    if not means or label_min == label_max:
        constant = default if num_rows == 0 else label_mean
        return LinearModel(family, constant, constant, 0.0, {}, bounds)

    nullable_features = [name for name in means if summary[name][0] < num_rows]
    repartitioned_df = _repartition_by_size(
        df, num_rows * len(["label", "weight", *means, *nullable_features])
    )
    model = _fit_centred(
        repartitioned_df,
        LinearModel(family, label_min, label_max, 0.0, {}, bounds),
        means,
        nullable_features,
        F.lit(1.0),
    )
    if robust:
        abs_error = F.abs(F.col("label") - model.prediction())
        huber_delta = 2 * df.agg(F.avg(abs_error)).first()[0]
        model = _fit_centred(
            repartitioned_df,
            model,
            means,
            nullable_features,
            F.least(F.lit(1.0), F.try_divide(F.lit(huber_delta), abs_error)),
        )
    return model
