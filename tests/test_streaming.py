"""Tests that streaming output is unaffected by arrival order or by replaying a micro-batch after a crash."""

from dataclasses import replace
from functools import partial
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest

from policymill.jobs.cleaning import build_warehouse_rows
from policymill.schema import FEED_SCHEMA, POLICY_COLUMNS, POLICY_YEAR_KEY
from policymill.sources.tables import get_table_location
from policymill.streaming import feed, policies
from policymill.streaming.runner import StreamOptions
from tests.support import (
    RUN_TIME,
    list_data_files,
    make_df,
    message,
    make_policy,
    collect_sorted_rows,
)


class StreamHarness:
    """Manage the input directory and checkpoint for a streaming job under test."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.inbox = spark, base_dir / "inbox"
        self.inbox.mkdir()
        self.options = StreamOptions(str(base_dir / "progress"), partitions=2)
        self.messages = spark.readStream.schema(FEED_SCHEMA).parquet(str(self.inbox))

    def deliver(self, start_query, *messages):
        """Write any messages to a new input file, then run the query until all available input is processed."""
        if messages:
            make_df(self.spark, list(messages), FEED_SCHEMA).coalesce(1).write.parquet(
                str(self.inbox), "append"
            )
        start_query(self.options).awaitTermination()

    def redo_last_batch(self, start_query):
        """Replay the last micro-batch, simulating a crash between the sink write and the checkpoint commit."""
        checkpoint_dir = Path(self.options.progress_folder)
        last_batch_id = max(
            path.name for path in (checkpoint_dir / "commits").glob("[0-9]*")
        )
        replay_checkpoint_dir = checkpoint_dir.with_name("progress-before-commit")
        ignore_last_commit = ignore_patterns(last_batch_id, f"*{last_batch_id}.crc*")
        copytree(
            checkpoint_dir,
            replay_checkpoint_dir,
            ignore=lambda directory, names: (
                ignore_last_commit(directory, names)
                if directory.endswith("commits")
                else []
            ),
        )
        self.options = replace(self.options, progress_folder=str(replay_checkpoint_dir))
        query = start_query(self.options)
        query.awaitTermination()
        assert query.recentProgress[0].batchId == int(last_batch_id)


@pytest.fixture
def harness(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_fact_journal_deduplicates_messages(spark, workspace, harness):
    journal_dir = workspace.folder("journal")
    rejected_dir = workspace.folder("rejected")
    start_query = partial(
        feed.start_fact_journal, harness.messages, journal_dir, rejected_dir, RUN_TIME
    )
    harness.deliver(
        start_query,
        message(1),
        message(1),
        message(2, ID=None),
        message(3, is_deleted=True),
    )
    harness.deliver(
        start_query,
        message(1),
        message(2, ID=None),
        message(4),
        message(5, Premium="inf"),
    )
    harness.redo_last_batch(start_query)
    assert collect_sorted_rows(
        feed.read_fact_journal(spark, journal_dir).select("message_id")
    ) == [(1,), (4,)]
    assert collect_sorted_rows(
        spark.read.parquet(rejected_dir).select("message_id")
    ) == [(2,), (5,)]


def test_late_message_does_not_overwrite_newer_update_or_delete(
    spark, workspace, harness
):
    table = workspace.table("state")
    missing_key_dir = workspace.folder("keyless")
    start_query = partial(
        feed.start_policy_state, harness.messages, table, missing_key_dir, RUN_TIME
    )

    def collect_state():
        assert (
            spark.table(table)
            .groupBy(*POLICY_YEAR_KEY)
            .count()
            .where("count > 1")
            .isEmpty()
        )
        return collect_sorted_rows(
            feed.read_policy_state(spark, table).select("ID", "message_id")
        )

    delete_message = message(2, 30, ID=2, is_deleted=True)
    harness.deliver(
        start_query,
        message(1, 30),
        delete_message,
        message(3, 30, ID=3),
        message(4, ID=None),
    )
    assert collect_state() == [(1, 1), (3, 3)]
    other_year_message = message(8, Date_last_renewal="1/1/2019")
    harness.deliver(
        start_query,
        message(5, 10),
        message(6, 10, ID=2),
        message(7, 30, ID=3),
        other_year_message,
    )
    harness.redo_last_batch(start_query)
    assert collect_state() == [(1, 1), (1, 8), (3, 7)]

    [unaffected_file] = (
        path
        for path in list_data_files(get_table_location(spark, table))
        if "2019-01" in path.parent.name
    )
    harness.deliver(start_query, message(9, 20, ID=2))
    assert unaffected_file.exists()
    assert collect_state() == [(1, 1), (1, 8), (3, 7)]
    assert collect_sorted_rows(spark.table(table).select("message_id")) == [
        (1,),
        (2,),
        (7,),
        (8,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(missing_key_dir).select("message_id")
    ) == [(4,)]


def test_running_counts_update_after_each_batch(spark, workspace, harness):
    table = workspace.table("lateness")
    start_query = partial(feed.start_lateness, harness.messages, table)
    harness.deliver(start_query, message(1), message(2))
    assert collect_sorted_rows(
        spark.table(table).select("messages", "redeliveries")
    ) == [(2, 0)]
    harness.deliver(start_query, message(1), message(3))
    harness.redo_last_batch(start_query)
    assert collect_sorted_rows(
        spark.table(table).select("messages", "redeliveries")
    ) == [(3, 1)]


def test_premium_alerts_are_emitted_exactly_once(spark, workspace, harness):
    known_premiums_table = workspace.table("known")
    alerts_dir = workspace.folder("alerts")
    initial_rows = [make_policy(Premium=premium) for premium in ("100", "200", "inf")]
    feed.store_known_premiums(
        build_warehouse_rows(make_df(spark, initial_rows), RUN_TIME),
        known_premiums_table,
    )
    start_query = partial(
        feed.start_premium_alerts,
        harness.messages,
        known_premiums_table,
        alerts_dir,
        RUN_TIME,
    )
    harness.deliver(
        start_query,
        message(1, Premium="100"),
        message(2, Premium="-200"),
        message(3, Premium="NaN"),
    )
    harness.deliver(
        start_query,
        message(1, Premium="100"),
        message(4, Premium="300"),
        message(5, ID=2),
    )
    harness.redo_last_batch(start_query)
    alerts_df = feed.read_premium_alerts(spark, alerts_dir).select(
        "message_id", "stored_premium", "new_premium"
    )
    assert collect_sorted_rows(alerts_df) == [(1, 200.0, 100.0), (4, 200.0, 300.0)]


def test_source_duplicates_are_preserved_and_replay_adds_no_rows(
    spark, workspace, harness, identities
):
    output_dir = workspace.folder("clean")
    raw_df = harness.messages.select(*POLICY_COLUMNS)
    start_query = partial(
        policies.start_enrich_and_clean, raw_df, identities, output_dir, RUN_TIME
    )
    harness.deliver(start_query, message(1))
    harness.deliver(start_query, message(1))
    harness.redo_last_batch(start_query)
    first, second = collect_sorted_rows(spark.read.parquet(output_dir))
    assert first == second


def test_input_files_are_processed_exactly_once(spark, workspace, harness, identities):
    folders = policies.DeliveryFolders(
        *map(workspace.folder, ["output", "log", "malformed", "seen"])
    )
    start_query = partial(
        policies.start_deliveries,
        spark,
        str(harness.inbox),
        identities,
        folders,
        RUN_TIME,
    )
    (harness.inbox / "a.csv").write_text('ID,Premium\n1,-5\n2,5\n3,"\n')
    (harness.inbox / "b.csv").write_text("id\n1\n")
    (harness.inbox / "c.csv").touch()
    harness.deliver(start_query)
    (harness.inbox / "d.csv").write_text("ID\n1\n")
    harness.deliver(start_query)
    harness.redo_last_batch(start_query)
    summary_rows = collect_sorted_rows(policies.summarize_deliveries(spark, folders))
    assert [row[1:] for row in summary_rows] == [
        (True, 2, 1, 1),
        (False, 0, 0, 0),
        (False, 0, 0, 0),
        (True, 1, 0, 0),
    ]
