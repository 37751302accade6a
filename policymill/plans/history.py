"""Queries that track changes to customers, vehicles and policy years."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from policymill.jobs.cleaning import build_warehouse_rows
from policymill.jobs.feed import (
    merge_customer_feed,
    store_current_customers,
    initialize_clean_table,
    upsert_feed,
)
from policymill.operators import history
from policymill.operators.cleaning import clean
from policymill.operators.feed import (
    clean_messages,
    get_latest_messages,
    preview_upsert,
)
from policymill.plans.dataset import RUN_TIME, clean_rows, load
from policymill.profiles import WAREHOUSE_PROFILE
from policymill.schema import KEY, PLATE, LAST_RENEWAL
from policymill.sources.scratch import Workspace
from policymill.sources.tables import replace_table

FEED_START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def upsert_policy_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert policy_feed into the stored clean table, applying the latest change for each policy year."""
    workspace = Workspace(spark)
    target_table = workspace.table("clean")
    quarantine_table = workspace.table("keyless_messages")
    initialize_clean_table(
        build_warehouse_rows(load(spark, data_dir, "policies_pii"), RUN_TIME),
        target_table,
    )
    return upsert_feed(
        load(spark, data_dir, "policy_feed"), target_table, quarantine_table, RUN_TIME
    )


def diff_feed_against_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how upserting policy_feed would change each policy year."""
    target_df = clean(
        load(spark, data_dir, "policies_pii"), WAREHOUSE_PROFILE, RUN_TIME
    )
    messages_df = clean_messages(load(spark, data_dir, "policy_feed"), RUN_TIME)
    return preview_upsert(target_df, get_latest_messages(messages_df))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with the latest known value of each attribute, to avoid fan-out in fact joins."""
    return history.get_current_customers(clean_rows(spark, data_dir, "policies_pii"))


def merge_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current customers as of the feed's start, then upsert the customer attributes from the feed."""
    target_table = Workspace(spark).table("dim_customer")
    store_current_customers(
        clean_rows(spark, data_dir, "policies_pii"), target_table, FEED_START
    )
    return merge_customer_feed(
        load(spark, data_dir, "policy_feed"), target_table, RUN_TIME
    )


def dim_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the effective-dated version history for each license plate."""
    history_df = history.build_vehicle_history(
        clean_rows(spark, data_dir, "policies_pii")
    )
    return replace_table(history_df, Workspace(spark).table("dim_vehicle_history"))


def fill_vehicle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing vehicle measurements from the same vehicle's earlier policy years."""
    columns = [
        KEY,
        PLATE,
        "Year_matriculation",
        LAST_RENEWAL,
        *history.MEASUREMENT_COLUMNS,
    ]
    return history.fill_vehicle_gaps(
        clean_rows(spark, data_dir, "policies_pii").select(*columns)
    )
