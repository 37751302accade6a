"""Lapse and renewal reports built from the fact table. Duplicate fact rows don't affect them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policymill.functions.numbers import money_total, safe_divide
from policymill.operators.joins import join_lookup
from policymill.schema import NEXT_RENEWAL, LAST_RENEWAL, CONTRACT_START

_CONTRACT_KEY = ["customer_id", "vehicle_id"]


def _has_lapsed() -> Column:
    return F.coalesce(F.col("Lapse") > 0, F.lit(False))


def summarize_contract_starts(
    facts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate rows, customers, premium and claim cost by contract start date within a date range.

    For a stored table, only that range is scanned.
    """
    return (
        facts.where(F.col(CONTRACT_START).between(start_date, end_date))
        .groupBy(CONTRACT_START)
        .agg(
            F.count("*").alias("policy_rows"),
            F.count_distinct("customer_id").alias("customers"),
            money_total("Premium").alias("premium"),
            money_total("Cost_claims_current_year").alias("claim_cost"),
        )
    )


def compute_lapse_rate_by_premium_change(facts: DataFrame) -> DataFrame:
    """Compute lapse rates by renewal year and premium change since the previous renewal (down, steady or up 10%+)."""
    premium = F.col("premium")
    previous_premium = F.col("previous")
    change_band = (
        F.when(previous_premium.isNull(), "first")
        .when(premium < previous_premium, "down")
        .when(premium * 10 >= previous_premium * 11, "up_10")
        .otherwise("steady")
    )
    return (
        facts.where(F.col(LAST_RENEWAL).isNotNull() & (F.col("Premium") > 0))
        .groupBy(*_CONTRACT_KEY, LAST_RENEWAL)
        .agg(
            F.max("Premium").alias("premium"), F.bool_or(_has_lapsed()).alias("lapsed")
        )
        .withColumn(
            "previous",
            F.lag(premium).over(
                Window.partitionBy(*_CONTRACT_KEY).orderBy(LAST_RENEWAL)
            ),
        )
        .groupBy(
            F.year(LAST_RENEWAL).alias("renewal_year"), change_band.alias("change_band")
        )
        .agg(F.count("*").alias("policy_years"), F.count_if("lapsed").alias("lapses"))
        .withColumn("lapse_rate", safe_divide("lapses", "policy_years"))
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute the share of contracts in each start-year cohort that were renewed 0, 1, 2... calendar years later."""
    years_since_start = F.year(LAST_RENEWAL) - F.year(CONTRACT_START)
    active_years = F.collect_set(F.when(years_since_start >= 0, years_since_start))
    # Every contract is also counted under a null year, which gives the cohort size in the same pass.
    is_cohort_total = F.col("years_since_start").isNull()
    cohort_size = F.max(F.when(is_cohort_total, F.col("active_contracts"))).over(
        Window.partitionBy("cohort_year")
    )
    return (
        facts.groupBy(*_CONTRACT_KEY, CONTRACT_START)
        .agg(F.array_append(active_years, F.lit(None).cast("int")).alias("years"))
        .select(
            F.year(CONTRACT_START).alias("cohort_year"),
            F.explode("years").alias("years_since_start"),
        )
        .groupBy("cohort_year", "years_since_start")
        .agg(F.count("*").alias("active_contracts"))
        .withColumn("cohort_contracts", cohort_size)
        .where(~is_cohort_total)
        .withColumn("retention", safe_divide("active_contracts", "cohort_contracts"))
    )


def find_renewals_due(
    facts: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return contracts whose latest policy year hasn't lapsed and ends in the date range, with customer details."""

    def latest_value(value: Column) -> Column:
        return F.max(F.struct(LAST_RENEWAL, value.alias("value")))["value"]

    renewals_due = (
        facts.where(F.col(LAST_RENEWAL).isNotNull())
        .groupBy(*_CONTRACT_KEY)
        .agg(
            latest_value(F.col(NEXT_RENEWAL)).alias("due_date"),
            latest_value(F.col("Premium")).alias("Premium"),
            latest_value(_has_lapsed()).alias("lapsed"),
        )
        .where(F.col("due_date").between(start_date, end_date) & ~F.col("lapsed"))
        .drop("lapsed")
    )
    return join_lookup(
        renewals_due,
        customers.select("customer_id", "First_Name", "Last_Name", "ZipCode"),
        ["customer_id"],
    )
