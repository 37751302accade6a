"""Track customer and vehicle attributes over time.

Rows are aggregated to one per key and renewal date before any window function runs, so window partition size is
bounded by the number of dates, no matter how many rows a fleet has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policymill.operators.cleaning import non_finite_to_null
from policymill.operators.frames import all_not_null, select_once
from policymill.operators.joins import join_group_aggregates
from policymill.schema import (
    CUSTOMER_ATTRIBUTES,
    DIM_CUSTOMER_SCHEMA,
    KEY,
    PLATE,
    LAST_RENEWAL,
    VEHICLE_ATTRIBUTES,
)

MEASUREMENT_COLUMNS = ("Power", "Cylinder_capacity", "Weight", "Length")


def _renewal_date() -> Column:
    return F.col(LAST_RENEWAL).cast("date").alias(LAST_RENEWAL)


def customer_columns() -> list[Column]:
    """Return the customer key and attribute columns of a cleaned table, aliased and cast to match dim_customer."""
    attributes = [
        F.col(name).cast(DIM_CUSTOMER_SCHEMA[name].dataType).alias(name)
        for name in CUSTOMER_ATTRIBUTES
    ]
    return [F.col(KEY).cast("bigint").alias("customer_id"), *attributes]


def get_current_customers(clean_df: DataFrame) -> DataFrame:
    """Return one row per customer with the latest non-null value of each attribute.

    Each attribute is resolved independently. Null renewal dates sort first, and ties on the same date are broken
    by taking the greatest value.
    """

    def latest_non_null(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct(LAST_RENEWAL, name)))[
            name
        ].alias(name)

    customers = clean_df.where(all_not_null([KEY])).select(
        *customer_columns(), _renewal_date()
    )
    return customers.groupBy("customer_id").agg(
        *map(latest_non_null, CUSTOMER_ATTRIBUTES)
    )


def build_vehicle_history(clean_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of vehicle attributes, with non-overlapping versions for each plate.

    A version is valid over [`valid_from`, `valid_to`), with a null `valid_to` for the current version. Ties on the
    same date are broken by taking the greatest attribute struct. Reverting to earlier values creates a new version.
    """
    vehicles = select_once(
        non_finite_to_null(clean_df),
        F.col(PLATE).alias("vehicle_id"),
        _renewal_date(),
        *VEHICLE_ATTRIBUTES
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("valid_from")
    return (
        vehicles.where(all_not_null(["vehicle_id", LAST_RENEWAL]))
        .groupBy("vehicle_id", F.col(LAST_RENEWAL).alias("valid_from"))
        .agg(F.max(F.struct(*VEHICLE_ATTRIBUTES)).alias("state"))
        .withColumn("previous", F.lag("state").over(vehicle_window))
        .where(~F.col("state").eqNullSafe(F.col("previous")))
        .select(
            "vehicle_id",
            F.row_number().over(vehicle_window).alias("version_no"),
            "valid_from",
            F.lead("valid_from").over(vehicle_window).alias("valid_to"),
            "state.*",
        )
    )


def fill_vehicle_gaps(
    clean_df: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Forward-fill missing measurements from the same vehicle's earlier policy years, adding a `filled_cells` count.

    Plates are reused when a vehicle is replaced, so the registration year must also match. NaN and infinite values
    are treated as missing. Rows with a null plate, year or renewal date are neither filled nor used to fill others.
    """
    vehicle_key = [PLATE, "Year_matriculation"]
    renewal_key = [*vehicle_key, LAST_RENEWAL]
    df = non_finite_to_null(clean_df).withColumn(LAST_RENEWAL, _renewal_date())
    prior_window = (
        Window.partitionBy(*vehicle_key)
        .orderBy(LAST_RENEWAL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_non_null = F.struct(
        *[
            F.last(name, ignorenulls=True).over(prior_window).alias(name)
            for name in columns
        ]
    )
    row_count = F.count("*").alias("_rows")
    fill_values_df = (
        select_once(df, *renewal_key, *columns)
        .groupBy(*renewal_key)
        .agg(
            *[
                F.max(F.when(all_not_null(renewal_key), F.col(name))).alias(name)
                for name in columns
            ],
            row_count
        )
        .select(*renewal_key, last_non_null.alias("_offer"), "_rows")
    )
    fill_values = F.col("_offer")
    filled_columns = {name: F.coalesce(name, fill_values[name]) for name in columns}
    fill_count = sum(
        (F.col(name).isNull() & fill_values[name].isNotNull()).cast("int")
        for name in columns
    )
    joined_df = join_group_aggregates(df, fill_values_df, renewal_key, "_rows")
    return joined_df.withColumns({**filled_columns, "filled_cells": fill_count}).drop(
        "_offer", "_rows"
    )
