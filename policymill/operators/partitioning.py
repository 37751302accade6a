"""Repartition DataFrames ahead of fan-out transformations and writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def repartition_for_fan_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` with an explicit count, so AQE doesn't coalesce small partitions before a fan-out."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance before a write, coalescing small partitions and splitting large ones across tasks."""
    return df.hint("rebalance", *partition_by)
