"""Distributed order statistics that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policymill.operators.joins import broadcast_if_small, join_lookup
from policymill.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    weight: Column,
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `weight` within each group, and `group_total`.

    Rows are range-partitioned into evenly sized partitions. Each partition computes a local cumulative sum, offset
    by the totals of preceding partitions, so only one row per partition and group has to be combined.
    """
    partitioned_df = df.withColumn("_weight", weight).repartitionByRange(
        *group_by, *order_by
    )
    materialized_df = materialize(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = [*group_by, "_slice"]

    group_window = Window.partitionBy(*group_by)
    offsets = (
        materialized_df.groupBy(*partition_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *partition_keys,
            (
                F.sum("_weight").over(group_window.orderBy("_slice")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    partition_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_lookup(materialized_df, broadcast_if_small(offsets), partition_keys)
        .withColumn(
            "running_total", F.col("_offset") + F.sum("_weight").over(partition_window)
        )
        .select(*df.columns, "running_total", "group_total")
    )


def assign_key_numbers(df: DataFrame, key: str) -> DataFrame:
    """Return distinct keys with their row counts, numbered consecutively from 1 in ascending order, nulls last."""
    counts = df.groupBy(key).agg(F.count("*").alias("policy_rows"))
    numbered_df = with_running_totals(counts, F.lit(1), [F.col(key).asc_nulls_last()])
    return numbered_df.select(
        key, F.col("running_total").alias("key_number"), "policy_rows"
    )


def compute_lower_medians(
    df: DataFrame, value_column: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute the exact `median` of each group's non-null values, taking the lower middle value for even counts."""
    counts = (
        df.where(F.col(value_column).isNotNull())
        .groupBy(*group_by, value_column)
        .agg(F.count("*").alias("_copies"))
    )
    median_rank = F.expr("(group_total + 1) div 2")
    cumulative_count = F.col("running_total")
    return (
        with_running_totals(counts, F.col("_copies"), [value_column], group_by)
        .where(
            (cumulative_count - F.col("_copies") < median_rank)
            & (median_rank <= cumulative_count)
        )
        .select(*group_by, F.col(value_column).alias("median"))
    )


def top_n_per_group(
    df: DataFrame, n: int, order_by: Sequence[str | Column], group_by: Sequence[str]
) -> DataFrame:
    """Return the top `n` rows of each group, ranked in `place`. Each task applies the limit before the shuffle."""
    rank_window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= n
    )
