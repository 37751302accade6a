"""Claims and loss reports built from the fact table.

Facts are pre-aggregated to the join grain to avoid data skew from fleets with many rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.functions.numbers import (
    floor_to_multiple,
    money_total,
    safe_divide,
    total,
)
from policymill.operators.joins import point_in_time_join
from policymill.operators.ranking import top_n_per_group
from policymill.profiles import DAYS_PER_YEAR
from policymill.schema import LAST_RENEWAL
from policymill.sources.scratch import materialize


def _aggregate_measures(facts_df: DataFrame, *grain: str | Column) -> DataFrame:
    """Aggregate the fact measures to the given `grain`."""
    return facts_df.groupBy(*grain).agg(
        F.count("*").alias("policy_rows"),
        F.sum("N_claims_current_year").alias("claims"),
        F.sum("Premium").alias("premium"),
        F.sum("Cost_claims_current_year").alias("claim_cost"),
    )


def _sum_measures(*names: str) -> list[Column]:
    """Return sum expressions that roll up the named columns from `_aggregate_measures`."""
    return [
        (money_total if name in ("premium", "claim_cost") else total)(name).alias(name)
        for name in names
    ]


def _renewal_year() -> Column:
    return F.year(LAST_RENEWAL).alias("renewal_year")


def loss_ratio_cube(facts_df: DataFrame) -> DataFrame:
    """Compute premium, claims and loss ratio by year, risk type and channel, with all subtotals.

    `grouped_by` shows 'Y', 'R' and 'C' for dimensions in the grouping set and '-' for those rolled up.
    """
    dimensions = {"Y": "renewal_year", "R": "Type_risk", "C": "Distribution_channel"}
    grouped_by = F.concat(
        *[
            F.when(F.grouping(name) == 0, code).otherwise("-")
            for code, name in dimensions.items()
        ]
    )
    measures = ["policy_rows", "claims", "premium", "claim_cost"]
    return (
        _aggregate_measures(
            facts_df, _renewal_year(), "Type_risk", "Distribution_channel"
        )
        .cube(*dimensions.values())
        .agg(grouped_by.alias("grouped_by"), *_sum_measures(*measures))
        .select(
            "grouped_by",
            *dimensions.values(),
            *measures,
            safe_divide("claim_cost", "premium").alias("loss_ratio")
        )
    )


def claims_by_age(facts_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Compute claim frequency and cost by area and ten-year band of age at renewal.

    `customers_df` must have one row per customer.
    """
    age = F.datediff(LAST_RENEWAL, "Date_birth") / DAYS_PER_YEAR
    return (
        _aggregate_measures(facts_df, "customer_id", LAST_RENEWAL)
        .join(customers_df, "customer_id", "left")
        .groupBy(floor_to_multiple(age, 10).alias("age_band"), "Area")
        .agg(*_sum_measures("policy_rows", "claims", "claim_cost"))
        .withColumn("claim_frequency", safe_divide("claims", "policy_rows"))
        .withColumn("cost_per_claim", safe_divide("claim_cost", "claims"))
    )


def claims_by_vehicle(facts_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Compute losses by fuel type and five-year vehicle age band, using the vehicle version valid at each renewal."""
    vehicles_df = versions_df.select(
        "vehicle_id", "valid_from", "valid_to", "Type_fuel", "Year_matriculation"
    )
    fuel = F.when(F.col("Type_fuel").isin("P", "D"), F.col("Type_fuel")).otherwise(
        "other"
    )
    age = F.year(LAST_RENEWAL) - F.col("Year_matriculation")
    return (
        point_in_time_join(
            _aggregate_measures(facts_df, "vehicle_id", LAST_RENEWAL),
            vehicles_df,
            "vehicle_id",
            LAST_RENEWAL,
        )
        .groupBy(fuel.alias("fuel"), floor_to_multiple(age, 5).alias("age_band"))
        .agg(*_sum_measures("policy_rows", "premium", "claim_cost"))
        .withColumn("loss_ratio", safe_divide("claim_cost", "premium"))
    )


def top_customers_by_claim_cost(facts_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` customers by claim cost per renewal year, with their share of that year's total."""
    cost = F.col("Cost_claims_current_year")
    costs_df = materialize(
        facts_df.where(F.col(LAST_RENEWAL).isNotNull() & (cost != 0))
        .groupBy(_renewal_year(), "customer_id")
        .agg(money_total(cost).alias("claim_cost"))
    )
    yearly_totals_df = costs_df.groupBy("renewal_year").agg(
        F.sum("claim_cost").alias("year_cost")
    )
    return (
        top_n_per_group(
            costs_df.where("claim_cost > 0"),
            top_n,
            [F.desc("claim_cost"), "customer_id"],
            ["renewal_year"],
        )
        .join(yearly_totals_df, "renewal_year")
        .withColumn("cost_share", safe_divide("claim_cost", "year_cost"))
        .select("renewal_year", "place", "customer_id", "claim_cost", "cost_share")
    )
