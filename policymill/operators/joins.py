"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policymill.functions.columns import column
from policymill.functions.numbers import total
from policymill.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
HOT_KEY_FRACTION = 0.001


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether `df` is small enough to broadcast. This triggers a Spark job, so materialize `df` first."""
    return _estimate_size_bytes(df) <= limit_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it is small enough, to avoid shuffling the other side of a join."""
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def hint_broadcast_or_shuffle_hash(keys_df: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but for distinct keys, falling back to a shuffle hash join if they are too large.

    A shuffle hash join shuffles the other side without sorting it. Sort-merge join is only used when the size per
    shuffle partition also exceeds the broadcast limit.
    """
    materialized_df = materialize(keys_df)
    size = _estimate_size_bytes(materialized_df)
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if size <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(materialized_df)
    return (
        materialized_df.hint("shuffle_hash")
        if size <= BROADCAST_LIMIT_BYTES * num_partitions
        else materialized_df
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table that has one row per key, using null-safe key equality.

    Adaptive query execution only splits skewed partitions if both sides read directly from a shuffle, which isn't
    the case when `lookup_df` was just grouped by the join keys. Joining on a struct of the keys forces a new
    shuffle on both sides. Spark still broadcasts `lookup_df` if its runtime size is small enough.
    """
    value_columns = [name for name in lookup_df.columns if name not in keys]
    keyed_df = lookup_df.select(F.struct(*keys).alias("_key"), *value_columns)
    return df.join(keyed_df, F.struct(*keys) == F.col("_key"), how).drop("_key")


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Left-join `df` to its per-key aggregates. `size` names the column holding each group's row count.

    A key is hot if it has more than `HOT_KEY_FRACTION` of the rows, so there are fewer than 1/`HOT_KEY_FRACTION`
    hot keys. Their aggregates are broadcast, and their rows are salted to spread them across shuffle partitions.
    Spark detects skew by size in bytes, so it can miss skew from identical rows, which compress very well.
    """
    aggregates = materialize(aggregates)
    hot_key_threshold = aggregates.agg(total(size)).first()[0] * HOT_KEY_FRACTION
    values = F.struct(*[name for name in aggregates.columns if name not in keys])
    hot_keys_df = aggregates.where(F.col(size) > hot_key_threshold).select(
        *keys, values.alias("_hot")
    )
    unsalted_df = aggregates.select(
        *keys, F.lit(None).cast("int").alias("_salt"), values.alias("_values")
    )

    salt = F.when(F.col("_hot").isNotNull(), F.spark_partition_id())
    joined_df = join_lookup(
        join_lookup(df, F.broadcast(hot_keys_df), keys).withColumn("_salt", salt),
        unsalted_df,
        [*keys, "_salt"],
    )
    return joined_df.withColumn("_values", F.coalesce("_hot", "_values")).select(
        *map(column, df.columns), "_values.*"
    )


def point_in_time_join(
    events: DataFrame, versions: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Join each event to the version of its key that is valid as of `date_column`. Unmatched events get nulls.

    A version is valid over [`valid_from`, `valid_to`), with a null `valid_to` if open-ended. The inputs are unioned
    and versions are forward-filled per key, so each event matches at most one version. Aggregate events to one row
    per key and date first, so that window partition size is bounded by the number of dates.
    """
    attributes = [
        name for name in versions.columns if name not in (key, "valid_from", "valid_to")
    ]
    version_starts = versions.select(
        key,
        F.col("valid_from").alias(date_column),
        F.struct("valid_to", *attributes).alias("_version"),
    )
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(date_column, "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    version = F.col("_version")
    is_valid = version.valid_to.isNull() | (F.col(date_column) < version.valid_to)
    return (
        events.withColumn("_is_event", F.lit(True))
        .unionByName(
            version_starts.withColumn("_is_event", F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumn("_version", F.last(version, ignorenulls=True).over(as_of_window))
        .where("_is_event")
        .select(
            *events.columns,
            *[F.when(is_valid, version[name]).alias(name) for name in attributes]
        )
    )
