"""Anomaly scores for rows whose values pass every rule but are implausible together, such as 200 hp from 300 cc.

For each risk type, the model estimates feature means, standard deviations and pairwise correlations. A row's score
is its largest absolute standardized residual when a feature is predicted from another feature or from the risk type.
Pairwise scoring needs no imputation and lets each score be attributed to specific features.
"""

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.functions.columns import isolate_codegen
from policymill.models.features import RISK_TYPES, Features, years_at_renewal
from policymill.operators.cleaning import non_finite_to_null
from policymill.schema import KEY, LAST_RENEWAL
from policymill.sources.scratch import materialize

ANOMALY_THRESHOLD = 6.0

_AMOUNT_COLUMNS = (
    "Premium",
    "Value_vehicle",
    "Power",
    "Cylinder_capacity",
    "Weight",
    "Length",
)
_ENGINE_COLUMNS = ("Power", "Cylinder_capacity")

# Values whose absolute z-score exceeds this in the first pass are excluded from the second-pass statistics.
_TRIM_THRESHOLD = 4.0
_MIN_DEVIATION = 0.01
_MIN_UNEXPLAINED_VARIANCE = 0.01


def _anomaly_features() -> Features:
    return {
        **{name: F.log(name) for name in _AMOUNT_COLUMNS},
        "age": years_at_renewal("Date_birth"),
        "years_licensed": years_at_renewal("Date_driving_licence"),
    }


def _with_class_stats(
    df: DataFrame, training_df: DataFrame, names: list[str]
) -> DataFrame:
    """Join each row to the statistics of its risk class. There is one class per risk type, and one for other codes."""
    stats_df = training_df.groupBy("risk_class").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in names],
        *[
            F.greatest(F.stddev_pop(name), F.lit(_MIN_DEVIATION)).alias(
                f"deviation_{name}"
            )
            for name in names
        ],
        *[
            F.covar_pop(x, y).alias(f"covariance_{x}_{y}")
            for x, y in combinations(names, 2)
        ],
    )
    return df.join(F.broadcast(stats_df), "risk_class")


def _z_score(name: str) -> Column:
    return (F.col(name) - F.col(f"mean_{name}")) / F.col(f"deviation_{name}")


def _pairwise_residual(x: str, y: str) -> Column:
    """Predict each of two standardized features from the other and return the larger absolute standardized residual."""
    correlation = F.col(f"covariance_{x}_{y}") / (
        F.col(f"deviation_{x}") * F.col(f"deviation_{y}")
    )
    residual = F.greatest(
        F.abs(F.col(x) - correlation * F.col(y)),
        F.abs(F.col(y) - correlation * F.col(x)),
    )
    return residual / F.sqrt(
        F.greatest(1 - correlation * correlation, F.lit(_MIN_UNEXPLAINED_VARIANCE))
    )


def score_anomalies(
    cleaned: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each cleaned row's scored columns with its `anomaly_score`, `reason` and `is_anomalous` flag.

    Date columns must be DateType. A row whose features are all null gets a score of 0 and a null reason.
    """
    features = _anomaly_features()
    names = list(features)
    risk_class = (
        F.when(F.col("Type_risk").isin(*RISK_TYPES), F.col("Type_risk"))
        .otherwise(0)
        .alias("risk_class")
    )
    feature_columns = [value.alias(name) for name, value in features.items()]
    output_struct = F.struct(
        KEY,
        LAST_RENEWAL,
        "Type_risk",
        *_AMOUNT_COLUMNS,
        "Date_birth",
        "Date_driving_licence",
    ).alias("shown")
    df = materialize(
        non_finite_to_null(cleaned).select(output_struct, risk_class, *feature_columns)
    )

    inlier_columns = [
        F.when(F.abs(_z_score(name)) <= _TRIM_THRESHOLD, F.col(name)).alias(name)
        for name in names
    ]
    trimmed_df = _with_class_stats(df, df, names).select("risk_class", *inlier_columns)
    standardized_df = _with_class_stats(df, trimmed_df, names).withColumns(
        {name: _z_score(name) for name in names}
    )

    residuals = {f"{name} vs Type_risk": F.abs(name) for name in names}
    residuals |= {
        f"{x} vs {y}": isolate_codegen(_pairwise_residual(x, y))
        for x, y in combinations(names, 2)
    }
    # log(0) is undefined. If the other engine column is positive, score a 0 as a 1, but always above the threshold.
    for x, y in permutations(_ENGINE_COLUMNS):
        distance = F.greatest(
            F.abs(F.col(f"mean_{x}")) / F.col(f"deviation_{x}"), F.lit(threshold + 1)
        )
        residuals[f"{x} of 0 vs {y}"] = F.when(
            (F.col("shown")[x] == 0) & (F.col("shown")[y] > 0), distance
        )
    score = F.array_max("surprises")
    reason = F.get(
        F.lit(list(residuals)), (F.array_position("surprises", score) - 1).cast("int")
    )
    return standardized_df.withColumn("surprises", F.array(*residuals.values())).select(
        "shown.*",
        F.coalesce(score, F.lit(0.0)).alias("anomaly_score"),
        reason.alias("reason"),
        F.coalesce(score > threshold, F.lit(False)).alias("is_anomalous"),
    )
