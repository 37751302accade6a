"""Queries for the insured portfolio: losses, lapses, renewals and exposure."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policymill.operators.history import get_current_customers, build_vehicle_history
from policymill.operators.star import fact_rows
from policymill.plans.dataset import RUN_TIME, clean_rows, facts
from policymill.reports import claims, exposure, retention
from policymill.schema import (
    FACT_POLICY_YEAR_KEY,
    NEXT_RENEWAL,
    LAST_RENEWAL,
    CONTRACT_START,
)

_MEASURES = ("Premium", "Cost_claims_current_year", "N_claims_current_year")


def loss_ratio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute premium, claims and loss ratio by year, risk type and distribution channel, with all subtotals."""
    return claims.loss_ratio_cube(
        facts(
            spark,
            data_dir,
            LAST_RENEWAL,
            "Type_risk",
            "Distribution_channel",
            *_MEASURES
        )
    )


def claims_by_driver_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim frequency and cost by policyholder age band and area."""
    cleaned_df = clean_rows(spark, data_dir, "policies_pii")
    fact_df = fact_rows(cleaned_df, RUN_TIME, ["customer_id", LAST_RENEWAL, *_MEASURES])
    return claims.claims_by_age(fact_df, get_current_customers(cleaned_df))


def claims_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate losses by the insured vehicle's fuel type and age as of each renewal."""
    cleaned_df = clean_rows(spark, data_dir, "policies_pii")
    fact_df = fact_rows(cleaned_df, RUN_TIME, ["vehicle_id", LAST_RENEWAL, *_MEASURES])
    return claims.claims_by_vehicle(fact_df, build_vehicle_history(cleaned_df))


def top_claim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by claim cost per year, with their share of the yearly total."""
    return claims.top_customers_by_claim_cost(
        facts(spark, data_dir, "customer_id", LAST_RENEWAL, "Cost_claims_current_year")
    )


def lapse_by_premium_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lapse rate by premium change at renewal."""
    return retention.compute_lapse_rate_by_premium_change(
        facts(spark, data_dir, *FACT_POLICY_YEAR_KEY, "Premium", "Lapse")
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention rates for contract cohorts grouped by start year."""
    return retention.compute_cohort_retention(
        facts(spark, data_dir, *FACT_POLICY_YEAR_KEY, CONTRACT_START)
    )


def renewals_due(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 6, 1),
    last_day: date = date(2025, 7, 31),
) -> DataFrame:
    """Return contracts due for renewal from `first_day` through `last_day`, with current customer details."""
    cleaned_df = clean_rows(spark, data_dir, "policies_pii")
    fact_df = fact_rows(
        cleaned_df, RUN_TIME, [*FACT_POLICY_YEAR_KEY, NEXT_RENEWAL, "Premium", "Lapse"]
    )
    return retention.find_renewals_due(
        fact_df, get_current_customers(cleaned_df), first_day, last_day
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lifetime premium, claims and lapses per customer in policies_raw."""
    return exposure.customer_summary(clean_rows(spark, data_dir, "policies_raw"))


def earned_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure and earned premium by month and risk type, up to the run date."""
    return exposure.earned_premium_by_month(
        clean_rows(spark, data_dir, "policies_raw"), RUN_TIME.date()
    )


def coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's continuous coverage periods and the gaps between them."""
    return exposure.coverage_spells(clean_rows(spark, data_dir, "policies_raw"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of renewing customers per month and over a trailing 12-month window."""
    return exposure.estimate_renewing_customers(
        clean_rows(spark, data_dir, "policies_raw")
    )
