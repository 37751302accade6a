"""Queries for model training and scoring on policy data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policymill.models import policy_models
from policymill.models.anomalies import score_anomalies
from policymill.models.segments import segment_vehicles
from policymill.models.tariff import fit_tariff
from policymill.operators.star import vehicle_rows
from policymill.plans.dataset import RUN_TIME, clean_rows

# Models are trained on policy years renewed before this date.
TRAINING_CUTOFF = date(2024, 1, 1)


def fit_claim_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiplicative claim-frequency tariff so expected claims match observed claims at each factor level."""
    return fit_tariff(clean_rows(spark, data_dir, "policies_raw"))


def lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a contract lapse model and score recent policy years."""
    return policy_models.lapse_scores(
        clean_rows(spark, data_dir, "policies_raw"), TRAINING_CUTOFF
    )


def claim_frequency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a claim frequency model and score recent policy years."""
    return policy_models.claim_frequency_scores(
        clean_rows(spark, data_dir, "policies_raw"), TRAINING_CUTOFF
    )


def claim_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a claim severity model and score recent policy years with at least one claim."""
    return policy_models.score_claim_severity(
        clean_rows(spark, data_dir, "policies_raw"), TRAINING_CUTOFF
    )


def premium_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regression model and predict the premium for every row."""
    return policy_models.premium_scores(
        clean_rows(spark, data_dir, "policies_raw"), TRAINING_CUTOFF
    )


def impute_vehicle_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing vehicle lengths using a model trained on the other measurements."""
    return policy_models.impute_lengths(
        clean_rows(spark, data_dir, "policies_raw"), TRAINING_CUTOFF
    )


def vehicle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vehicle dimension into eight segments by power, engine size, weight and value."""
    return segment_vehicles(
        vehicle_rows(clean_rows(spark, data_dir, "policies_pii"), RUN_TIME)
    )


def anomalous_policy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each row in policies_raw and report the contributing features."""
    return score_anomalies(clean_rows(spark, data_dir, "policies_raw"))
