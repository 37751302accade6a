"""Apply the change data capture (CDC) feed. Each message is a full-row upsert or a delete for one policy year."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymill.clock import to_utc
from policymill.functions.columns import concat_matching_names
from policymill.operators.cleaning import clean
from policymill.operators.frames import all_not_null, latest_per_key, select_once
from policymill.operators.history import customer_columns
from policymill.operators.joins import join_lookup
from policymill.operators.lineage import format_data_version
from policymill.profiles import WAREHOUSE_PROFILE
from policymill.schema import (
    CUSTOMER_ATTRIBUTES,
    ENVELOPE_COLUMNS,
    KEY,
    MESSAGE_ORDER,
    POLICY_YEAR_KEY,
    LAST_RENEWAL,
)
from policymill.sources.scratch import materialize

MONTH_COLUMN = "renewal_month"


def clean_messages(feed: DataFrame, run_time: datetime) -> DataFrame:
    """Clean each message's payload with the warehouse profile, leaving the envelope columns unchanged."""
    return clean(feed, WAREHOUSE_PROFILE, run_time, not_dates=ENVELOPE_COLUMNS)


def keyless_messages(messages: DataFrame) -> DataFrame:
    """Return cleaned messages with an incomplete policy year key: a null ID, plate or renewal date."""
    return select_once(messages, "*", where=~all_not_null(POLICY_YEAR_KEY))


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest cleaned message for each policy year, regardless of redeliveries or arrival order."""
    return latest_per_key(
        select_once(messages, "*", where=all_not_null(POLICY_YEAR_KEY)),
        POLICY_YEAR_KEY,
        MESSAGE_ORDER,
    )


def get_upsert_rows(messages: DataFrame) -> DataFrame:
    """Return the payload and `message_id` of each message, excluding deletes."""
    return messages.where(~F.col("is_deleted")).drop(
        "changed_at", "received_at", "is_deleted"
    )


def with_renewal_month(df: DataFrame) -> DataFrame:
    """Add `renewal_month` as yyyy-MM. It is derived from the policy year key, so an update can never change it."""
    return df.withColumn(
        MONTH_COLUMN,
        F.coalesce(F.col(LAST_RENEWAL).cast("string").substr(1, 7), F.lit("unknown")),
    )


def preview_upsert(target_df: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Return the action each message would apply to its policy year: insert, update, delete, ignore or unchanged.

    Both inputs are already cleaned, so formatting differences don't count as changes. For updates,
    `changed_columns` lists the columns that differ from any matching target row. `stored_rows` counts the matches.
    """
    latest_messages = materialize(latest_messages)
    value_columns = [
        name
        for name in latest_messages.columns
        if name not in (*ENVELOPE_COLUMNS, *POLICY_YEAR_KEY)
    ]
    incoming_df = latest_messages.select(
        *POLICY_YEAR_KEY, F.struct(*value_columns).alias("_new")
    )
    change_flags = {
        name: F.bool_or(~F.col(name).eqNullSafe(F.col("_new")[name]))
        for name in value_columns
    }
    matches = (
        join_lookup(
            select_once(target_df, *POLICY_YEAR_KEY, *value_columns),
            incoming_df,
            POLICY_YEAR_KEY,
            "inner",
        )
        .groupBy(*POLICY_YEAR_KEY)
        .agg(
            F.count("*").alias("stored_rows"),
            concat_matching_names(change_flags).alias("differing"),
        )
    )
    is_deleted = F.col("is_deleted")
    is_new = F.col("stored_rows").isNull()
    action = (
        F.when(is_new, F.when(is_deleted, "ignore").otherwise("insert"))
        .when(is_deleted, "delete")
        .when(F.col("differing") != "", "update")
        .otherwise("unchanged")
    )
    return (
        latest_messages.join(matches, list(POLICY_YEAR_KEY), "left")
        .withColumn(LAST_RENEWAL, F.col(LAST_RENEWAL).cast("date"))
        .select(
            *POLICY_YEAR_KEY,
            "message_id",
            F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
            action.alias("action"),
            F.when(action == "update", F.col("differing"))
            .otherwise("")
            .alias("changed_columns"),
        )
    )


def get_customer_changes(
    dimension: DataFrame, messages: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the rows to upsert into the customer dimension (SCD Type 1), based on each customer's latest message.

    Nulls in a message don't overwrite existing values, and deletes are ignored. Returned rows get a new update
    timestamp and data version; existing rows keep their creation timestamp.
    """
    updates = messages.where(~F.col("is_deleted") & all_not_null([KEY])).select(
        *customer_columns(), *MESSAGE_ORDER
    )
    latest_updates = latest_per_key(updates, ["customer_id"], MESSAGE_ORDER)
    incoming_df = latest_updates.select(
        "customer_id", F.struct(*CUSTOMER_ATTRIBUTES).alias("_new")
    )
    joined_df = dimension.withColumn("_stored", F.lit(True)).join(
        incoming_df, "customer_id", "right"
    )

    merged_columns = {
        name: F.coalesce(F.col("_new")[name], name) for name in CUSTOMER_ATTRIBUTES
    }
    is_new = F.col("_stored").isNull()
    is_changed = reduce(
        or_,
        [~value.eqNullSafe(F.col(name)) for name, value in merged_columns.items()],
        is_new,
    )
    audit_columns = {
        "dw_created_timestamp": F.when(is_new, to_utc(run_time)).otherwise(
            F.col("dw_created_timestamp")
        ),
        "dw_updated_timestamp": F.lit(to_utc(run_time)),
        "dw_data_version": F.lit(format_data_version(run_time)),
    }
    return (
        joined_df.where(is_changed)
        .withColumns({**merged_columns, **audit_columns})
        .select(*dimension.columns)
    )
