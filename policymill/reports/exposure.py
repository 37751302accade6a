"""Exposure and coverage reports built from cleaned policy rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policymill.functions.numbers import finite, safe_divide, total
from policymill.operators.frames import all_not_null, select_once
from policymill.schema import KEY, NEXT_RENEWAL, LAST_RENEWAL, CONTRACT_START

# A sketch of 2**15 registers has a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15


def _select_coverage_periods(
    cleaned_df: DataFrame, *columns: str | Column
) -> DataFrame:
    """Select coverage periods of at least one day, from `first_day` (inclusive) to `end_day` (exclusive)."""
    bounds = F.col(LAST_RENEWAL).cast("date").alias("first_day"), F.col(
        NEXT_RENEWAL
    ).cast("date").alias("end_day")
    return select_once(cleaned_df, *columns, *bounds).where(
        F.col("end_day") > F.col("first_day")
    )


def customer_summary(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate lifetime premium, claims and lapses per customer, ignoring NaN and infinite amounts."""
    return (
        cleaned_df.where(all_not_null([KEY]))
        .groupBy(KEY)
        .agg(
            F.count("*").alias("policy_rows"),
            F.min(F.col(CONTRACT_START).cast("date")).alias("first_start"),
            F.max(F.col(LAST_RENEWAL).cast("date")).alias("last_renewal"),
            total(finite(F.col("Premium")), "double").alias("premium"),
            total(finite(F.col("Cost_claims_year")), "double").alias("claim_cost"),
            F.try_sum(F.coalesce("N_claims_year", F.lit(0))).alias("claims"),
            F.count_if(F.col("Lapse") > 0).alias("lapses"),
        )
        .withColumn("loss_ratio", safe_divide("claim_cost", "premium"))
    )


def earned_premium_by_month(cleaned_df: DataFrame, run_date: date) -> DataFrame:
    """Prorate each premium by day and sum the amount earned before `run_date` by month and risk type.

    Rows with the same coverage period are pre-aggregated before being exploded into months.
    """
    first_day = F.col("first_day")
    month = F.col("month_start")
    earned_until = F.least("end_day", F.lit(run_date))
    months = F.sequence(
        F.trunc(first_day, "month"),
        F.date_sub(earned_until, 1),
        F.expr("INTERVAL 1 MONTH"),
    )
    earned_days = F.datediff(
        F.least(earned_until, F.add_months(month, 1)), F.greatest(first_day, month)
    )
    return (
        _select_coverage_periods(
            cleaned_df, "Type_risk", finite(F.col("Premium")).alias("Premium")
        )
        .where(first_day < run_date)
        .groupBy("Type_risk", "first_day", "end_day")
        .agg(F.count("*").alias("rows"), F.sum("Premium").alias("premium"))
        .withColumn("month_start", F.explode(months))
        .groupBy("month_start", "Type_risk")
        .agg(
            F.sum("rows").alias("policy_rows"),
            F.sum(F.col("rows") * earned_days).alias("exposure_days"),
            total(
                F.col("premium") * (earned_days / F.datediff("end_day", first_day)),
                "double",
            ).alias("earned_premium"),
        )
    )


def coverage_spells(cleaned_df: DataFrame) -> DataFrame:
    """Merge each customer's overlapping or adjacent policy years into continuous periods, with the gap before each.

    Rows are pre-aggregated by customer and start date, so window partition size is bounded by the number of dates.
    """
    customer_window = Window.partitionBy(KEY).orderBy("first_day")
    covered_until = F.max("end_day").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.datediff("first_day", "covered_until")
    return (
        _select_coverage_periods(cleaned_df.where(all_not_null([KEY])), KEY)
        .groupBy(KEY, "first_day")
        .agg(F.max("end_day").alias("end_day"), F.count("*").alias("rows"))
        .withColumn("covered_until", covered_until)
        .withColumn("gap_days", F.when(gap_days > 0, gap_days))
        .withColumn("spell", F.count("gap_days").over(customer_window))
        .groupBy(KEY, "spell")
        .agg(
            F.min("first_day").alias("spell_start"),
            F.max("end_day").alias("spell_end"),
            F.sum("rows").alias("policy_rows"),
            F.max("gap_days").alias("gap_days"),
        )
        .drop("spell")
    )


def estimate_renewing_customers(cleaned_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct renewing customers per month and over the trailing twelve months.

    A single scan builds one HyperLogLog sketch per month; the trailing counts come from unions of those sketches.
    """

    def estimate_cardinality(sketch: Column) -> Column:
        # The self-union makes the estimate depend only on the sketch's registers,
        # so the result is independent of input row order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    renewals_df = select_once(
        cleaned_df.where(all_not_null([KEY])),
        KEY,
        F.trunc(LAST_RENEWAL, "month").alias("month"),
    )
    is_renewal_month = F.col("months_later") == 0
    return (
        renewals_df.where(all_not_null(["month"]))
        .groupBy("month")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(KEY, _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(F.add_months("month", "months_later").alias("month_start"))
        .agg(
            F.max(F.when(is_renewal_month, F.col("rows"))).alias("policy_rows"),
            F.max(
                F.when(is_renewal_month, estimate_cardinality(F.col("sketch")))
            ).alias("month_customers"),
            estimate_cardinality(F.hll_union_agg("sketch")).alias("year_customers"),
        )
        .where(all_not_null(["policy_rows"]))
    )
