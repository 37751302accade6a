"""Jobs that apply the change feed to stored tables, rewriting only the affected partitions.

A companion history table tracks the last message that updated or deleted each policy year. Older messages are
skipped, so the result does not depend on how the feed is split across runs, and reruns are idempotent.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.clock import to_utc
from policymill.jobs.outcome import JobResult, finish_job
from policymill.jobs.star import StarTables
from policymill.operators import star
from policymill.operators.feed import (
    MONTH_COLUMN,
    clean_messages,
    get_customer_changes,
    keyless_messages,
    get_latest_messages,
    get_upsert_rows,
    with_renewal_month,
)
from policymill.operators.history import get_current_customers
from policymill.operators.joins import hint_broadcast_or_shuffle_hash, join_lookup
from policymill.operators.lineage import (
    format_data_version,
    with_lineage,
    with_load_timestamps,
)
from policymill.operators.partitioning import rebalance_for_write
from policymill.schema import (
    FACT_SCHEMA,
    FACT_POLICY_YEAR_KEY,
    KEY,
    MESSAGE_ORDER,
    PLATE,
    POLICY_YEAR_KEY,
    LAST_RENEWAL,
)
from policymill.session import run_concurrently
from policymill.sources.feed_history import get_history_table_name, read_history
from policymill.sources.scratch import materialize
from policymill.sources.tables import (
    SchemaChangeError,
    append_with_schema_evolution,
    partition_columns,
    read_table,
    replace_rows_by_key,
    store_table,
    swap_table,
)

_BUCKET_COLUMN = "customer_bucket"
_CUSTOMER_BUCKETS = 32


@dataclass(frozen=True)
class _FeedRun:
    """A run's cleaned `messages`, prior `last_changes` per policy year, and the newer messages to apply (`winners`)."""

    messages: DataFrame
    last_changes: DataFrame
    winners: DataFrame


def _change_order_key() -> Column:
    return F.struct(*MESSAGE_ORDER)


@contextmanager
def _feed_run(
    feed: DataFrame, tables: Sequence[str], keyless_table: str, run_time: datetime
) -> Iterator[_FeedRun]:
    """Yield the feed's changes to the first table, and record them in every table's history if the block succeeds."""
    spark = feed.sparkSession
    messages = materialize(with_lineage(clean_messages(feed, run_time), run_time))
    prior_changes = messages.limit(0)
    if (history := read_history(spark, tables[0])) is not None:
        feed_keys = hint_broadcast_or_shuffle_hash(
            messages.select(*POLICY_YEAR_KEY).distinct()
        )
        prior_changes = join_lookup(history, feed_keys, POLICY_YEAR_KEY, "left_semi")
    last_changes = materialize(
        prior_changes.groupBy(*POLICY_YEAR_KEY).agg(
            F.max(_change_order_key()).alias("last_change")
        )
    )
    latest = join_lookup(get_latest_messages(messages), last_changes, POLICY_YEAR_KEY)
    is_newer = F.isnull("last_change") | (_change_order_key() > F.col("last_change"))
    changes = materialize(latest.where(is_newer).drop("last_change"))
    yield _FeedRun(messages, last_changes, changes)
    applied = changes.select(*POLICY_YEAR_KEY, *MESSAGE_ORDER, "is_deleted")
    # Write the first table's history last, because reruns use it as the commit marker.
    for table in tables[1:]:
        append_with_schema_evolution(applied, get_history_table_name(spark, table))
    run_concurrently(
        spark,
        lambda: append_with_schema_evolution(
            keyless_messages(messages).distinct(),
            keyless_table,
            once_per=["message_id"],
        ),
        lambda: append_with_schema_evolution(
            applied, get_history_table_name(spark, tables[0])
        ),
    )


def _with_feed_columns(clean: DataFrame) -> DataFrame:
    df = (
        clean
        if "message_id" in clean.columns
        else clean.withColumn("message_id", F.lit(None).cast("bigint"))
    )
    return with_renewal_month(df)


def initialize_clean_table(
    clean: DataFrame, table: str, table_format: str | None = None
) -> None:
    """Create or replace a clean table for feed upserts: partitioned by `renewal_month`, with a `message_id` column."""
    store_table(
        rebalance_for_write(_with_feed_columns(clean), [MONTH_COLUMN]),
        table,
        table_format,
        [MONTH_COLUMN],
    )


def _update_clean_table(changes: DataFrame, table: str) -> None:
    """Apply the changes, migrating the table to the `initialize_clean_table` layout in the same write if needed."""
    spark = changes.sparkSession
    keys = with_renewal_month(changes).select(MONTH_COLUMN, *POLICY_YEAR_KEY)
    upserts = with_renewal_month(get_upsert_rows(changes))
    if partition_columns(spark, table) == [MONTH_COLUMN]:
        replace_rows_by_key(table, keys, upserts)
        return
    merged = existing = _with_feed_columns(spark.table(table))
    if not changes.isEmpty():
        merged = join_lookup(
            existing, hint_broadcast_or_shuffle_hash(keys), keys.columns, "left_anti"
        ).unionByName(upserts, allowMissingColumns=True)
    if schema_diff := set(merged.dtypes) ^ set(existing.dtypes):
        raise SchemaChangeError(
            f"the new rows differ from {table} in {sorted(dict(schema_diff))}"
        )
    initialize_clean_table(merged, table)


def _update_facts(
    changes: DataFrame, fact_table: str, rejected_table: str, run_time: datetime
) -> None:
    keys = (
        changes.withColumn(LAST_RENEWAL, F.col(LAST_RENEWAL).cast("date"))
        .select(*POLICY_YEAR_KEY)
        .toDF(*FACT_POLICY_YEAR_KEY)
    )
    run_concurrently(
        changes.sparkSession,
        lambda: replace_rows_by_key(
            fact_table, keys, star.fact_rows(get_upsert_rows(changes), run_time)
        ),
        lambda: append_with_schema_evolution(
            star.rejected_facts(get_upsert_rows(changes)),
            rejected_table,
            once_per=["message_id"],
        ),
    )


def _update_dimensions(
    changes: DataFrame, clean: DataFrame, tables: StarTables, run_time: datetime
) -> None:
    """Recompute the dimension rows for changed customers and plates from all of their clean rows."""
    spark = clean.sparkSession

    def split_by_changed_keys(
        table: str, key: str, clean_key: str
    ) -> tuple[DataFrame, DataFrame]:
        changed_keys = hint_broadcast_or_shuffle_hash(
            changes.select(clean_key).distinct()
        )
        unchanged = join_lookup(
            read_table(spark, table), changed_keys.toDF(key), [key], "left_anti"
        )
        return unchanged, join_lookup(clean, changed_keys, [clean_key], "left_semi")

    def update_customers() -> None:
        unchanged, source_rows = split_by_changed_keys(
            tables.dim_customer, "customer_id", KEY
        )
        swap_table(
            unchanged.unionByName(star.customer_rows(source_rows, run_time)),
            tables.dim_customer,
        )

    def update_vehicles() -> None:
        unchanged, source_rows = split_by_changed_keys(
            tables.dim_vehicle, "vehicle_id", PLATE
        )
        vehicles = materialize(star.select_distinct_vehicles(source_rows))
        append_with_schema_evolution(
            star.rejected_vehicles(vehicles),
            tables.rejected_vehicles,
            once_per=vehicles.columns,
        )
        swap_table(
            unchanged.unionByName(star.build_valid_vehicle_rows(vehicles, run_time)),
            tables.dim_vehicle,
        )

    run_concurrently(spark, update_customers, update_vehicles)


def upsert_feed(
    feed: DataFrame,
    clean_table: str,
    keyless_table: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge corrections, new policy years and deletions into the clean table, and return the updated table.

    The latest change for each policy year wins. `message_id` identifies a row's source message, if any. A table that
    wasn't created by `initialize_clean_table` is migrated to that layout.
    """
    read_table(feed.sparkSession, clean_table)
    with _feed_run(feed, [clean_table], keyless_table, to_utc(run_time)) as run:
        _update_clean_table(run.winners, clean_table)
    return feed.sparkSession.table(clean_table).drop(MONTH_COLUMN)


def refresh_facts(
    feed: DataFrame,
    fact_table: str,
    keyless_table: str,
    rejected_table: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Apply the feed to the fact table, and return the updated table.

    Correcting a contract start moves the row to another partition. If a policy year's latest change fails validation,
    it is appended to `rejected_table`, and the rows it supersedes are still deleted.
    """
    spark = feed.sparkSession
    run_time = to_utc(run_time)
    read_table(spark, fact_table)
    with _feed_run(feed, [fact_table], keyless_table, run_time) as run:
        _update_facts(run.winners, fact_table, rejected_table, run_time)
    return read_table(spark, fact_table, FACT_SCHEMA)


def maintain_warehouse(
    feed: DataFrame,
    clean_table: str,
    tables: StarTables,
    keyless_table: str,
    run_time: datetime | None = None,
) -> JobResult:
    """Apply one run's messages to the clean table and all star schema tables, and return the fact table.

    Reports the number of distinct `messages`, and of `stale_messages` among them that an earlier run superseded. Rows
    quarantined by any run are retained. To recover from a failure, rerun with the same messages.
    """
    spark, run_time = feed.sparkSession, to_utc(run_time)
    read_table(spark, clean_table)
    with _feed_run(
        feed, [clean_table, tables.fact_policy_activity], keyless_table, run_time
    ) as run:
        distinct_messages = join_lookup(
            run.messages.select(*POLICY_YEAR_KEY, *MESSAGE_ORDER).distinct(),
            run.last_changes,
            POLICY_YEAR_KEY,
        )
        counts = distinct_messages.agg(
            F.count("*"), F.count_if(_change_order_key() < F.col("last_change"))
        )
        (message_count, stale_count), _ = run_concurrently(
            spark, counts.first, lambda: _update_clean_table(run.winners, clean_table)
        )
        if not run.winners.isEmpty():
            run_concurrently(
                spark,
                lambda: _update_facts(
                    run.winners,
                    tables.fact_policy_activity,
                    tables.rejected_facts,
                    run_time,
                ),
                lambda: _update_dimensions(
                    run.winners, spark.table(clean_table), tables, run_time
                ),
            )
    facts = read_table(spark, tables.fact_policy_activity, FACT_SCHEMA)
    return finish_job(
        tables.fact_policy_activity,
        facts,
        messages=message_count,
        stale_messages=stale_count,
    )


def _with_bucket(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        _BUCKET_COLUMN, F.pmod(F.hash("customer_id"), F.lit(_CUSTOMER_BUCKETS))
    )


def store_current_customers(
    clean: DataFrame, table: str, run_time: datetime | None = None
) -> DataFrame:
    """Create or replace a hash-partitioned dimension with one row per customer, for use by `merge_customer_feed`."""
    run_time = to_utc(run_time)
    customers = with_load_timestamps(get_current_customers(clean), run_time)
    bucketed = _with_bucket(
        customers.withColumn("dw_data_version", F.lit(format_data_version(run_time)))
    )
    store_table(
        rebalance_for_write(bucketed, [_BUCKET_COLUMN]),
        table,
        partition_by=[_BUCKET_COLUMN],
        required=["customer_id"],
    )
    return clean.sparkSession.table(table).drop(_BUCKET_COLUMN)


def merge_customer_feed(
    feed: DataFrame, table: str, run_time: datetime | None = None
) -> DataFrame:
    """Upsert the feed's customer details into a table created by `store_current_customers`, and return the table.

    This dimension keeps no history (SCD Type 1): the entire feed is assumed to be newer than the table.
    """
    spark = feed.sparkSession
    run_time = to_utc(run_time)
    changes = get_customer_changes(
        read_table(spark, table), clean_messages(feed, run_time), run_time
    )
    changes = materialize(_with_bucket(changes))
    replace_rows_by_key(table, changes.select(_BUCKET_COLUMN, "customer_id"), changes)
    return spark.table(table).drop(_BUCKET_COLUMN)
