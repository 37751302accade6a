"""Models of lapse, claims, premium and vehicle length.

Each model takes cleaned policy rows with DateType dates and trains only on policy years renewed before `cutoff`, so
its scores for later years reflect out-of-time performance. NaN and infinite values are treated as null.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.functions.columns import isolate_codegen
from policymill.models import features as f
from policymill.models.features import Features
from policymill.models.regression import fit_linear
from policymill.operators.cleaning import non_finite_to_null
from policymill.schema import KEY, LAST_RENEWAL
from policymill.sources.scratch import materialize

# Fallback predictions for an empty training set.
_DEFAULT_LAPSE_RATE = 0.15
_DEFAULT_CLAIM_FREQUENCY = 0.25
_DEFAULT_CLAIM_COST = 500.0
_DEFAULT_PREMIUM = 400.0
_DEFAULT_LENGTH = 4.2

# The star schema stores lengths as decimal(4,2).
_LENGTH_LIMIT = 100.0


def _prepare_features(
    cleaned: DataFrame, features: Features, *columns: str
) -> tuple[DataFrame, list[str]]:
    """Materialize the features once for training and scoring. Return the DataFrame and the feature column names."""
    feature_exprs = {
        f"feature_{name}": isolate_codegen(value.cast("double"))
        for name, value in features.items()
    }
    df = (
        non_finite_to_null(cleaned)
        .withColumns(feature_exprs)
        .select(KEY, LAST_RENEWAL, *columns, *feature_exprs)
    )
    return materialize(df), list(feature_exprs)


def _predict_typical_amount(
    training_df: DataFrame, amount: Column, features: list[str], default: float
) -> Column:
    """Predict the typical value of a positive amount by robust log-linear regression, so effects are multiplicative."""
    model = fit_linear(
        training_df.where(amount > 0),
        F.log(amount),
        features,
        "gaussian",
        math.log(default),
        robust=True,
    )
    return F.exp(model.prediction())


def lapse_scores(cleaned: DataFrame, cutoff: date) -> DataFrame:
    """Predict `lapse_probability` for each policy year from `cutoff` on, using logistic regression."""
    lapse = F.col("Lapse")
    is_training = F.col(LAST_RENEWAL) < cutoff
    features_df, features = _prepare_features(
        cleaned,
        f.risk_features() | f.premium_features() | f.current_year_claim_features(),
        "Lapse",
    )
    df = features_df.where(lapse.isin(0, 1))
    model = fit_linear(
        df.where(is_training), lapse, features, "binomial", _DEFAULT_LAPSE_RATE
    )
    return df.where(~is_training).select(
        KEY, LAST_RENEWAL, lapse, model.prediction().alias("lapse_probability")
    )


def claim_frequency_scores(cleaned: DataFrame, cutoff: date) -> DataFrame:
    """Predict `expected_claims` for each policy year from `cutoff` on, using Poisson regression."""
    claims = F.col("N_claims_year")
    is_training = F.col(LAST_RENEWAL) < cutoff
    features_df, features = _prepare_features(
        cleaned, f.risk_features() | f.premium_features(), "N_claims_year"
    )
    df = features_df.where(claims.isNotNull())
    model = fit_linear(
        df.where(is_training), claims, features, "poisson", _DEFAULT_CLAIM_FREQUENCY
    )
    return df.where(~is_training).select(
        KEY, LAST_RENEWAL, claims, model.prediction().alias("expected_claims")
    )


def score_claim_severity(cleaned: DataFrame, cutoff: date) -> DataFrame:
    """Return the predicted `typical_cost` and actual `cost_per_claim` for policy years with claims from `cutoff` on."""
    claims = F.col("N_claims_year")
    cost = F.col("Cost_claims_year")
    is_training = F.col(LAST_RENEWAL) < cutoff
    features_df, features = _prepare_features(
        cleaned,
        f.risk_features() | f.current_year_claim_features(),
        "N_claims_year",
        "Cost_claims_year",
    )
    df = features_df.where((claims > 0) & (cost > 0)).withColumn(
        "cost_per_claim", F.try_divide(cost, claims)
    )
    prediction = _predict_typical_amount(
        df.where(is_training), F.col("cost_per_claim"), features, _DEFAULT_CLAIM_COST
    )
    return df.where(~is_training).select(
        KEY, LAST_RENEWAL, "cost_per_claim", prediction.alias("typical_cost")
    )


def premium_scores(cleaned: DataFrame, cutoff: date) -> DataFrame:
    """Return `predicted_premium` for every row, as a suggestion for null premiums and a benchmark for the rest."""
    df, features = _prepare_features(cleaned, f.risk_features(), "Premium")
    prediction = _predict_typical_amount(
        df.where(F.col(LAST_RENEWAL) < cutoff),
        F.col("Premium"),
        features,
        _DEFAULT_PREMIUM,
    )
    return df.select(
        KEY, LAST_RENEWAL, "Premium", prediction.alias("predicted_premium")
    )


def impute_lengths(cleaned: DataFrame, cutoff: date) -> DataFrame:
    """Return `predicted_length` for every row, and `filled_length`, which imputes null or oversized lengths with it."""
    length = F.col("Length")
    features_df, features = _prepare_features(
        cleaned, f.vehicle_features() | f.weight_by_risk_type_features(), "Length"
    )
    df = features_df.withColumn("Length", F.when(length < _LENGTH_LIMIT, length))
    prediction = _predict_typical_amount(
        df.where(F.col(LAST_RENEWAL) < cutoff), length, features, _DEFAULT_LENGTH
    )
    predictions_df = df.select(
        KEY, LAST_RENEWAL, length, prediction.alias("predicted_length")
    )
    return predictions_df.withColumn(
        "filled_length", F.coalesce(length, "predicted_length")
    )
