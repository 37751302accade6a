"""Streaming jobs that consume the change feed.

A message or its redelivery may arrive weeks late and must still be counted exactly once, so these jobs set no
watermark. Their deduplication state retains every `message_id` and nothing else per message.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from policymill.functions.dates import to_utc_instant
from policymill.functions.numbers import finite
from policymill.operators.audit import build_change_log
from policymill.operators.feed import (
    MONTH_COLUMN,
    clean_messages,
    keyless_messages,
    get_latest_messages,
    with_renewal_month,
)
from policymill.operators.frames import all_not_null, select_once
from policymill.operators.joins import (
    broadcast_if_small,
    join_group_aggregates,
    join_lookup,
)
from policymill.operators.lineage import with_lineage
from policymill.operators.partitioning import rebalance_for_write
from policymill.operators.star import fact_rows, rejected_facts
from policymill.schema import (
    FACT_SCHEMA,
    FEED_SCHEMA,
    POLICY_YEAR_KEY,
    LAST_RENEWAL,
    CONTRACT_START,
)
from policymill.session import cached, run_concurrently, sql_settings
from policymill.sources.files import make_folder
from policymill.sources.tables import (
    create_table,
    build_partition_filter,
    overwrite_partitions,
    collect_partition_values,
    store_table,
    table_exists,
)
from policymill.streaming.runner import StreamOptions

LATE_AFTER_SECONDS = 3600

_ALERT_SCHEMA = """
    message_id bigint, ID bigint, LicensePlateNumber string, Date_last_renewal date,
    stored_premium double, new_premium double
"""


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.dropDuplicates(["message_id"])


def _read_affected_partitions(batch_df: DataFrame, table: str) -> DataFrame:
    """Read only the table partitions for the renewal months in a micro-batch."""
    return batch_df.sparkSession.table(table).where(
        build_partition_filter(
            MONTH_COLUMN,
            collect_partition_values(with_renewal_month(batch_df), MONTH_COLUMN),
        )
    )


def _build_fan_out_writer(
    stream_df: DataFrame, *sinks: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that caches each micro-batch and passes it, with its batch ID, to every sink."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Materialize the cache. The sinks are stateless, so they can use adaptive query execution to handle skew.
            batch_df.count()
            with sql_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                run_concurrently(
                    batch_df.sparkSession,
                    *[partial(sink, batch_df, batch_id) for sink in sinks],
                )

    return stream_df.writeStream.foreachBatch(process_batch)


def _build_overwrite_writer(counts_df: DataFrame, table: str) -> DataStreamWriter:
    """Build a writer that overwrites a table with the complete running counts after each micro-batch.

    The output size grows with the time range covered, not with the feed volume.
    """
    spark = counts_df.sparkSession
    if not table_exists(spark, table):
        create_table(spark, table, counts_df.schema)

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        batch_df.write.insertInto(table, overwrite=True)
        spark.catalog.refreshTable(table)

    return counts_df.writeStream.outputMode("complete").foreachBatch(overwrite_table)


def start_fact_journal(
    feed: DataFrame,
    journal_folder: str,
    rejected_folder: str,
    run_time: datetime,
    options: StreamOptions,
) -> StreamingQuery:
    """Append non-delete messages to a fact journal partitioned by contract start, and quarantine rejected ones.

    The journal is append-only, so a correction adds a new row. Each micro-batch writes to its own subdirectories and
    overwrites them on retry, making the writes idempotent.
    """

    def write_facts(batch_df: DataFrame, batch_id: int) -> None:
        # Range partitioning yields one file for most start dates, while spreading a skewed date across several tasks.
        facts_df = fact_rows(
            batch_df, run_time, carry=["message_id"]
        ).repartitionByRange(CONTRACT_START, "message_id")
        facts_df.write.parquet(
            f"{journal_folder}/batch={batch_id}",
            "overwrite",
            partitionBy=CONTRACT_START,
        )

    def write_rejected_facts(batch_df: DataFrame, batch_id: int) -> None:
        rejected_facts(batch_df).write.parquet(
            f"{rejected_folder}/batch={batch_id}", "overwrite"
        )

    make_folder(feed.sparkSession, journal_folder)
    deduplicated_df = _deduplicate_messages(feed.where(~F.col("is_deleted")))
    cleaned_df = with_lineage(clean_messages(deduplicated_df, run_time), run_time)
    return options.start(
        feed.sparkSession,
        _build_fan_out_writer(cleaned_df, write_facts, write_rejected_facts),
    )


def read_fact_journal(spark: SparkSession, journal_folder: str) -> DataFrame:
    """Read the full journal, returning `message_id` and the fact columns."""
    schema = StructType([FEED_SCHEMA["message_id"], *FACT_SCHEMA])
    return spark.read.schema(schema).parquet(journal_folder).select(*schema.names)


def start_policy_state(
    feed: DataFrame,
    state_table: str,
    keyless_folder: str,
    run_time: datetime,
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert the latest message for each policy year into a state table. Read it with `read_policy_state`.

    Each micro-batch reads and rewrites only the affected renewal month partitions. Deletes are kept as tombstones, so
    an older, late-arriving message can't undo them. Reprocessing a micro-batch is idempotent.
    """
    spark = feed.sparkSession
    messages_df = with_renewal_month(clean_messages(feed, run_time))
    if not table_exists(spark, state_table):
        create_table(spark, state_table, messages_df.schema, [MONTH_COLUMN])

    def upsert_state(batch_df: DataFrame, _: int) -> None:
        keyed_df = batch_df.where(all_not_null(POLICY_YEAR_KEY))
        merged_df = get_latest_messages(
            _read_affected_partitions(keyed_df, state_table).unionByName(keyed_df)
        )
        overwrite_partitions(
            rebalance_for_write(merged_df, [MONTH_COLUMN]), state_table
        )
        spark.catalog.refreshTable(state_table)

    def write_keyless_messages(batch_df: DataFrame, batch_id: int) -> None:
        keyless_messages(batch_df).drop(MONTH_COLUMN).write.parquet(
            f"{keyless_folder}/batch={batch_id}", "overwrite"
        )

    return options.start(
        spark, _build_fan_out_writer(messages_df, upsert_state, write_keyless_messages)
    )


def read_policy_state(spark: SparkSession, state_table: str) -> DataFrame:
    """Read the latest message for each policy year, excluding deleted policy years."""
    state_df = (
        spark.table(state_table)
        .where(~F.col("is_deleted"))
        .drop("received_at", "is_deleted", MONTH_COLUMN)
    )
    return state_df.withColumn("changed_at", to_utc_instant(F.col("changed_at")))


def start_repair_counts(
    feed: DataFrame, table: str, run_time: datetime, options: StreamOptions
) -> StreamingQuery:
    """Maintain running counts of the audited profile's repairs by change date, column and rule."""
    messages_df = _deduplicate_messages(feed).withColumn(
        "change_day", F.col("changed_at").cast("date")
    )
    change_log_df = build_change_log(messages_df, run_time, context=["change_day"])
    counts_df = change_log_df.groupBy("change_day", "column_name", "rule").agg(
        F.count("*").alias("entries")
    )
    return options.start(feed.sparkSession, _build_overwrite_writer(counts_df, table))


def start_lateness(
    feed: DataFrame, table: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain hourly counts of messages, redeliveries and late arrivals, along with the maximum delay."""
    received_at = to_utc_instant(F.col("received_at"))
    changed_at = to_utc_instant(F.col("changed_at"))
    delay_seconds = (F.unix_micros(received_at) - F.unix_micros(changed_at)) / 1e6
    deliveries_df = feed.select(
        "message_id", received_at.alias("received"), delay_seconds.alias("delay")
    )
    # Union the deduplicated messages with all deliveries; the difference in counts is the number of redeliveries.
    is_message = F.col("is_message")
    counts_df = (
        _deduplicate_messages(deliveries_df)
        .withColumn("is_message", F.lit(True))
        .union(deliveries_df.withColumn("is_message", F.lit(False)))
        .groupBy(F.window("received", "1 hour").start.alias("window_start"))
        .agg(
            F.count_if(is_message).alias("messages"),
            (F.count_if(~is_message) - F.count_if(is_message)).alias("redeliveries"),
            F.count_if(is_message & (F.col("delay") > LATE_AFTER_SECONDS)).alias(
                "late_messages"
            ),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    return options.start(feed.sparkSession, _build_overwrite_writer(counts_df, table))


def store_known_premiums(cleaned_df: DataFrame, table: str) -> None:
    """Materialize the maximum finite premium per policy year to avoid recomputing it in every micro-batch."""
    premiums_df = select_once(
        cleaned_df, *POLICY_YEAR_KEY, finite(F.col("Premium")).alias("Premium")
    )
    non_null_df = premiums_df.where(all_not_null(premiums_df.columns))
    max_premiums_df = with_renewal_month(
        non_null_df.groupBy(*POLICY_YEAR_KEY).agg(
            F.max("Premium").alias("stored_premium")
        )
    )
    store_table(
        rebalance_for_write(max_premiums_df, [MONTH_COLUMN]),
        table,
        partition_by=[MONTH_COLUMN],
    )


def start_premium_alerts(
    feed: DataFrame,
    known_premiums: str,
    alert_folder: str,
    run_time: datetime,
    options: StreamOptions,
) -> StreamingQuery:
    """Append one alert for each message whose premium differs from the one stored by `store_known_premiums`.

    A plain stream-static join would shuffle the entire premiums table for every micro-batch. Instead, each micro-batch
    reads only its own renewal month partitions and joins on its distinct keys to select the few rows it needs.
    """

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = broadcast_if_small(batch_df.groupBy(*POLICY_YEAR_KEY).count())
        matched_premiums_df = join_lookup(
            _read_affected_partitions(batch_df, known_premiums).drop(MONTH_COLUMN),
            keys_df,
            POLICY_YEAR_KEY,
            "inner",
        )
        alerts_df = (
            join_group_aggregates(
                batch_df, matched_premiums_df, POLICY_YEAR_KEY, "count"
            )
            .drop("count")
            .where(F.col("new_premium") != F.col("stored_premium"))
            .withColumn(LAST_RENEWAL, F.col(LAST_RENEWAL).cast("date"))
        )
        alerts_df.write.parquet(f"{alert_folder}/batch={batch_id}", "overwrite")

    make_folder(feed.sparkSession, alert_folder)
    messages_df = clean_messages(feed.where(~F.col("is_deleted")), run_time)
    new_premiums_df = select_once(
        messages_df,
        "message_id",
        *POLICY_YEAR_KEY,
        finite(F.col("Premium")).alias("new_premium"),
    )
    deduplicated_df = _deduplicate_messages(
        new_premiums_df.where(all_not_null(new_premiums_df.columns))
    )
    return options.start(
        feed.sparkSession, _build_fan_out_writer(deduplicated_df, write_alerts)
    )


def read_premium_alerts(spark: SparkSession, alert_folder: str) -> DataFrame:
    """Read all premium alerts written so far."""
    return spark.read.schema(_ALERT_SCHEMA).parquet(
        alert_folder, recursiveFileLookup=True
    )
