"""Queries that clean tables and log the changes."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymill.jobs.cleaning import (
    audit_table,
    clean_in_place,
    clean_table,
    clean_with_log,
    consolidate_sources,
    build_warehouse_rows,
)
from policymill.operators import audit, cleaning
from policymill.operators.column_rules import apply_rule_table
from policymill.operators.frames import existing_columns
from policymill.plans.dataset import RUN_TIME, load, register
from policymill.profiles import AUDITED_PROFILE, NUMBER_TYPES, WAREHOUSE_PROFILE
from policymill.reports.quality import describe_columns
from policymill.reports.repairs import reconcile_value_counts
from policymill.schema import DATE_COLUMNS, KEY, POLICY_COLUMNS
from policymill.sources.change_log import read_log, overwrite_log_partition
from policymill.sources.line_archive import read_archived_deliveries
from policymill.sources.scratch import Workspace
from policymill.sources.tables import SchemaChangeError, replace_table

log = logging.getLogger(__name__)


def clean_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean policies_pii with the warehouse profile, add lineage columns and write the clean table."""
    workspace = Workspace(spark)
    return clean_table(
        spark,
        register(workspace, data_dir, "policies_pii"),
        workspace.table("clean"),
        RUN_TIME,
    ).table


def clean_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean policies_raw with the audited profile and write the change log for the run date."""
    return clean_with_log(
        load(spark, data_dir, "policies_raw"), Workspace(spark).folder("log"), RUN_TIME
    )


def audit_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stored copy of policies_pii with the audited profile and reconcile removed values with the change log."""
    workspace = Workspace(spark)
    source_table = workspace.table("policies")
    target_table = workspace.table("audited")
    log_dir = workspace.folder("log")
    raw_df = replace_table(load(spark, data_dir, "policies_pii"), source_table)
    cleaned_df = audit_table(spark, source_table, target_table, log_dir, RUN_TIME).table
    return reconcile_value_counts(raw_df, cleaned_df, read_log(spark, log_dir))


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one log row per change the audited profile makes to policies_raw, and return the stored log."""
    log_dir = Workspace(spark).folder("log")
    overwrite_log_partition(
        audit.build_change_log(load(spark, data_dir, "policies_raw"), RUN_TIME),
        log_dir,
        RUN_TIME,
    )
    return read_log(spark, log_dir)


def rerun_daily_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one run for yesterday and two for today, then count the entries. The rerun overwrites today's partition."""
    log_dir = Workspace(spark).folder("log")
    runs = [
        (RUN_TIME - timedelta(days=1), "policies_pii"),
        (RUN_TIME, "policy_feed"),
        (RUN_TIME, "policies_raw"),
    ]
    for run_time, table in runs:
        policies_df = load(spark, data_dir, table).select(*POLICY_COLUMNS)
        overwrite_log_partition(
            audit.build_change_log(policies_df, run_time), log_dir, run_time
        )
    return (
        read_log(spark, log_dir)
        .groupBy("run_date", "column_name", "rule")
        .agg(F.count("*").alias("entries"))
    )


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the dates in policies_raw from any of fourteen formats to yyyy-MM-dd strings."""
    dates_df = load(spark, data_dir, "policies_raw").select(KEY, *DATE_COLUMNS)
    return cleaning.standardize_dates(
        dates_df, DATE_COLUMNS, WAREHOUSE_PROFILE.spellings
    )


def safe_cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric strings in policies_raw to numbers, returning null for unparsable values."""
    return cleaning.read_numbers(
        load(spark, data_dir, "policies_raw").select(KEY, *NUMBER_TYPES), NUMBER_TYPES
    )


def clean_typed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the warehouse profile to policies_typed, which has typed dates, a missing column and extra columns."""
    return build_warehouse_rows(load(spark, data_dir, "policies_typed"), RUN_TIME)


def coerce_typed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the audited numeric rules to policies_typed, truncating fractions instead of rejecting them."""
    typed_df = load(spark, data_dir, "policies_typed")
    return cleaning.repair_values(
        typed_df.select(KEY, *existing_columns(typed_df, NUMBER_TYPES)),
        AUDITED_PROFILE,
        RUN_TIME,
    )


def apply_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the numeric strings in policies_raw using the rules in column_rules."""
    numeric_df = load(spark, data_dir, "policies_raw").select(KEY, *NUMBER_TYPES)
    return apply_rule_table(
        numeric_df, load(spark, data_dir, "column_rules"), list(NUMBER_TYPES)
    )


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate policies_raw on its cleaned values, counting each row's copies and distinct raw variants."""
    return cleaning.deduplicate_cleaned_rows(
        load(spark, data_dir, "policies_raw"), WAREHOUSE_PROFILE, RUN_TIME
    )


def preview_clean_rows(
    spark: SparkSession, data_dir: str, num_rows: int = 20
) -> DataFrame:
    """Clean up to `num_rows` rows of policies_pii to preview the rules before a full run."""
    return build_warehouse_rows(
        load(spark, data_dir, "policies_pii").limit(num_rows), RUN_TIME
    )


def clean_table_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stored copy of policies_raw in place and describe the resulting columns."""
    table = Workspace(spark).table("policies")
    replace_table(load(spark, data_dir, "policies_raw"), table)
    try:
        clean_in_place(spark, table, RUN_TIME)
    except SchemaChangeError as exc:
        log.info("%s; replacing its schema too", exc)
        clean_in_place(spark, table, RUN_TIME, allow_schema_change=True)
    return describe_columns(spark.table(table))


def consolidate_policy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the string, typed and CSV sources into one clean table with a common schema."""
    tables = ("policies_raw", "policies_pii", "policies_typed")
    sources = {table: load(spark, data_dir, table) for table in tables}
    sources["policy_csv_lines"] = read_archived_deliveries(
        load(spark, data_dir, "policy_csv_lines")
    ).records()
    return consolidate_sources(
        sources, Workspace(spark).table("all_policies"), RUN_TIME
    )
