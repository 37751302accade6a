"""Star schema checks: duplicate dimension keys, orphaned facts and source-to-target reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymill.functions.columns import concat_matching_names, has_multiple_values
from policymill.functions.numbers import finite, money_total, total
from policymill.operators.cleaning import number_reader
from policymill.operators.conform import is_valid_row
from policymill.operators.frames import select_once
from policymill.operators.star import build_fact_error_exprs
from policymill.schema import FACT_SCHEMA, LAST_RENEWAL
from policymill.sources.scratch import materialize

_RAW_AMOUNT = "raw_amount"


def _find_duplicate_keys(dimension: DataFrame, table_name: str, key: str) -> DataFrame:
    differing_columns = concat_matching_names(
        {
            column: has_multiple_values(column)
            for column in dimension.columns
            if column != key
        }
    )
    return (
        dimension.groupBy(key)
        .agg(
            F.count("*").alias("dim_rows"), differing_columns.alias("differing_columns")
        )
        .where(F.col("dim_rows") > 1)
        .withColumn("table_name", F.lit(table_name))
    )


def find_key_conflicts(customers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return duplicate dimension keys and the columns in which their rows differ. Null counts as a distinct value."""
    return (
        _find_duplicate_keys(customers, "dim_customer", "customer_id")
        .unionByName(
            _find_duplicate_keys(vehicles, "dim_vehicle", "vehicle_id"),
            allowMissingColumns=True,
        )
        .select(
            "table_name", "customer_id", "vehicle_id", "dim_rows", "differing_columns"
        )
    )


def _compute_join_metrics(
    fact_totals: DataFrame, dimension: DataFrame, table_name: str, join_key: str
) -> DataFrame:
    combined = fact_totals.unionByName(
        dimension.select(join_key, F.lit(1).alias("dim_rows")), allowMissingColumns=True
    )
    totals_by_key = combined.groupBy(join_key).agg(
        total("facts").alias("facts"),
        total("dim_rows").alias("dim_rows"),
        money_total("premium").alias("premium"),
    )
    fact_rows = F.col("facts")
    dim_rows = F.col("dim_rows")
    return totals_by_key.agg(
        F.lit(table_name).alias("table_name"),
        total(fact_rows).alias("fact_rows"),
        total(F.when(dim_rows == 0, fact_rows)).alias("orphan_rows"),
        total(F.when(dim_rows > 1, fact_rows)).alias("multiplied_rows"),
        total(fact_rows * dim_rows).alias("joined_rows"),
        F.count_if(fact_rows == 0).alias("unused_keys"),
        money_total("premium").alias("premium"),
        total(F.col("premium") * dim_rows, "decimal(38,2)").alias("joined_premium"),
    )


def check_referential_integrity(
    facts: DataFrame, customers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Report orphaned facts per dimension, and how much duplicate keys inflate a join's row count and premium.

    The join is never executed. Its size is derived by multiplying the per-key counts of both sides.
    """
    fact_totals = materialize(
        facts.groupBy("customer_id", "vehicle_id").agg(
            F.count("*").alias("facts"), F.sum("Premium").alias("premium")
        )
    )
    customer_metrics = _compute_join_metrics(
        fact_totals, customers, "dim_customer", "customer_id"
    )
    return customer_metrics.union(
        _compute_join_metrics(fact_totals, vehicles, "dim_vehicle", "vehicle_id")
    )


def with_raw_amount(raw_df: DataFrame) -> DataFrame:
    """Add a column that preserves each row's signed premium before cleaning, for `premium_reconciliation`."""
    return raw_df.withColumn(
        _RAW_AMOUNT,
        finite(number_reader("Premium", raw_df.schema["Premium"].dataType, "double")),
    )


def premium_reconciliation(cleaned_df: DataFrame) -> DataFrame:
    """Reconcile row counts and premiums from the source to the fact table, by renewal year and outcome.

    `cleaned_df` must have passed through `with_raw_amount` before it was cleaned.
    """
    raw_amount = F.col(_RAW_AMOUNT)
    outcome = F.col("outcome")
    outcome_expr = (
        F.when(~is_valid_row(build_fact_error_exprs(cleaned_df)), "set_aside")
        .when(raw_amount.isNull(), "no_amount")
        .when(raw_amount < 0, "made_positive")
        .otherwise("kept")
    )
    loaded_premium = F.when(
        outcome != "set_aside",
        F.col("Premium").try_cast(FACT_SCHEMA["Premium"].dataType),
    )
    return (
        select_once(
            cleaned_df,
            F.year(LAST_RENEWAL).alias("renewal_year"),
            outcome_expr.alias("outcome"),
            raw_amount,
            "Premium",
        )
        .groupBy("renewal_year", "outcome")
        .agg(
            F.count("*").alias("policy_rows"),
            total(raw_amount, "double").alias("raw_premium"),
            money_total(loaded_premium).alias("loaded_premium"),
        )
    )
