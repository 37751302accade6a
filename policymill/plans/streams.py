"""Queries that replay a table through a streaming job and return the job's persisted output.

The table is replayed in three batches. The job stops after each batch and resumes from its checkpoint for the next.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymill.functions.hashing import draw
from policymill.operators.cleaning import clean
from policymill.plans.dataset import RUN_TIME, default_identities, load
from policymill.profiles import WAREHOUSE_PROFILE
from policymill.schema import FEED_SCHEMA, RAW_POLICY_SCHEMA
from policymill.sources.line_archive import restore_files, extract_restored_file_id
from policymill.sources.scratch import Workspace
from policymill.streaming import feed, policies
from policymill.streaming.runner import StreamReplay


def _prepare_feed_replay(
    workspace: Workspace, data_dir: str
) -> tuple[StreamReplay, DataFrame]:
    replay = StreamReplay(workspace)
    return replay, replay.stage_table(
        load(workspace.spark, data_dir, "policy_feed"), FEED_SCHEMA
    )


def stream_enrich_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and clean policies_raw as a stream, appending each row exactly once."""
    workspace = Workspace(spark)
    replay = StreamReplay(workspace)
    output_dir = workspace.folder("clean")
    raw_df = replay.stage_table(
        load(spark, data_dir, "policies_raw"), RAW_POLICY_SCHEMA
    )
    identities = default_identities(spark, data_dir)
    replay.run(
        partial(
            policies.start_enrich_and_clean, raw_df, identities, output_dir, RUN_TIME
        )
    )
    return spark.read.schema(
        policies.enrich_and_clean(raw_df, identities, RUN_TIME).schema
    ).parquet(output_dir)


def stream_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file once as it arrives in the landing directory, and return output counts per file."""
    workspace = Workspace(spark)
    replay = StreamReplay(workspace)
    archive_df = load(spark, data_dir, "policy_csv_lines")
    batched_df = archive_df.withColumn(
        "batch", draw(F.col("file_id"), "batch", replay.batches)
    )
    restore_files(batched_df, replay.staging, group_by=["batch"])
    output_dirs = policies.DeliveryFolders(
        *map(workspace.folder, ["output", "log", "malformed_lines", "files_seen"])
    )
    identities = default_identities(spark, data_dir)
    replay.run(
        partial(
            policies.start_deliveries,
            spark,
            replay.inbox,
            identities,
            output_dirs,
            RUN_TIME,
        )
    )
    summary_df = policies.summarize_deliveries(spark, output_dirs)
    return summary_df.withColumn(
        "file", extract_restored_file_id(F.col("file"))
    ).withColumnRenamed("file", "file_id")


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into an append-only fact journal, deduplicating redelivered messages."""
    workspace = Workspace(spark)
    replay, messages_df = _prepare_feed_replay(workspace, data_dir)
    journal_dir = workspace.folder("journal")
    replay.run(
        partial(
            feed.start_fact_journal,
            messages_df,
            journal_dir,
            workspace.folder("rejected"),
            RUN_TIME,
        )
    )
    return feed.read_fact_journal(spark, journal_dir)


def stream_latest_policy_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each policy year, handling out-of-order messages and deletes."""
    workspace = Workspace(spark)
    replay, messages_df = _prepare_feed_replay(workspace, data_dir)
    table = workspace.table("policy_state")
    missing_key_dir = workspace.folder("keyless_messages")
    replay.run(
        partial(feed.start_policy_state, messages_df, table, missing_key_dir, RUN_TIME)
    )
    return feed.read_policy_state(spark, table)


def stream_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's data quality with running counts of repairs per day, column and rule."""
    workspace = Workspace(spark)
    replay, messages_df = _prepare_feed_replay(workspace, data_dir)
    table = workspace.table("repair_counts")
    replay.run(partial(feed.start_repair_counts, messages_df, table, RUN_TIME))
    return spark.table(table)


def stream_premium_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a feed message's premium differs from the one in the cleaned policies_pii."""
    workspace = Workspace(spark)
    replay, messages_df = _prepare_feed_replay(workspace, data_dir)
    cleaned_df = clean(
        load(spark, data_dir, "policies_pii"), WAREHOUSE_PROFILE, RUN_TIME
    )
    lookup_table = workspace.table("known_premiums")
    alerts_dir = workspace.folder("alerts")
    feed.store_known_premiums(cleaned_df, lookup_table)
    replay.run(
        partial(
            feed.start_premium_alerts, messages_df, lookup_table, alerts_dir, RUN_TIME
        )
    )
    return feed.read_premium_alerts(spark, alerts_dir)


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and duplicate feed messages in hourly windows."""
    workspace = Workspace(spark)
    replay, messages_df = _prepare_feed_replay(workspace, data_dir)
    table = workspace.table("lateness")
    replay.run(partial(feed.start_lateness, messages_df, table))
    return spark.table(table)
