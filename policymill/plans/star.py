"""Queries that load, maintain and validate the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymill.functions.numbers import money_total
from policymill.jobs import rebuild, star
from policymill.jobs.cleaning import build_warehouse_rows
from policymill.jobs.compaction import compact_table, get_partition_file_stats
from policymill.jobs.feed import refresh_facts
from policymill.operators.cleaning import clean
from policymill.operators.star import customer_rows, fact_rows, vehicle_rows
from policymill.plans.dataset import (
    RUN_TIME,
    clean_rows,
    default_identities,
    load,
    register,
    store_clean,
)
from policymill.profiles import WAREHOUSE_PROFILE
from policymill.reports import star_health
from policymill.reports.retention import summarize_contract_starts
from policymill.schema import FACT_SCHEMA, KEY, PLATE, LAST_RENEWAL, CONTRACT_START
from policymill.sources.scratch import Workspace, materialize
from policymill.sources.tables import append_rows, create_table


def _prepare_star_load(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, star.StarTables]:
    workspace = Workspace(spark)
    return spark.table(store_clean(workspace, data_dir)), star.StarTables.in_database(
        workspace.database
    )


def _store_facts(workspace: Workspace, data_dir: str) -> str:
    """Load the fact table and `rejected_facts` from policies_pii, and return the fact table name."""
    tables = star.StarTables.in_database(workspace.database)
    star.load_fact(
        workspace.spark.table(store_clean(workspace, data_dir)), tables, RUN_TIME
    )
    return tables.fact_policy_activity


def _aggregate_by_start_date(
    facts_df: DataFrame, count_alias: str, premium_alias: str
) -> DataFrame:
    return facts_df.groupBy(CONTRACT_START).agg(
        F.count("*").alias(count_alias), money_total("Premium").alias(premium_alias)
    )


def _join_before_and_after(
    before_df: DataFrame, after_df: DataFrame, *columns: str
) -> DataFrame:
    zero_filled_columns = [F.coalesce(name, F.lit(0)).alias(name) for name in columns]
    return before_df.join(after_df, CONTRACT_START, "full").select(
        CONTRACT_START, *zero_filled_columns
    )


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension from the cleaned policies_pii."""
    tables = star.StarTables.in_database(Workspace(spark).database)
    return star.load_dim_customer(
        clean_rows(spark, data_dir, "policies_pii"), tables, RUN_TIME
    ).table


def load_dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vehicle dimension from the cleaned policies_pii, quarantining rows that can't be cast to its schema."""
    tables = star.StarTables.in_database(Workspace(spark).database)
    return star.load_dim_vehicle(
        clean_rows(spark, data_dir, "policies_pii"), tables, RUN_TIME
    ).table


def load_fact_policy_activity(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the partitioned fact table from the cleaned policies_pii, quarantining rows that violate its schema."""
    return star.load_fact(
        *_prepare_star_load(spark, data_dir), RUN_TIME, strict=strict
    ).table


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three star schema tables from the cleaned policies_pii, and return load metrics for each."""
    workspace = Workspace(spark)
    tables = star.StarTables.in_database(workspace.database)
    return star.load_star(spark, store_clean(workspace, data_dir), tables, RUN_TIME)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, clean and load policies_raw into the star schema, and return the fact table."""
    workspace = Workspace(spark)
    raw_table, name_pool_table = (
        register(workspace, data_dir, table) for table in ("policies_raw", "name_pool")
    )
    tables = rebuild.WarehouseTables.in_database(workspace.database)
    return rebuild.rebuild_warehouse(
        spark, raw_table, name_pool_table, tables, run_time=RUN_TIME
    ).table


def resume_warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a rebuild after cleaning, resume it from its checkpoint, and report which run built each stage."""
    workspace = Workspace(spark)
    raw_table, name_pool_table = (
        register(workspace, data_dir, table) for table in ("policies_raw", "name_pool")
    )
    tables = rebuild.WarehouseTables.in_database(workspace.database)
    checkpoint_dir = workspace.folder("progress")
    rebuild.rebuild_warehouse(
        spark,
        raw_table,
        name_pool_table,
        tables,
        run_time=RUN_TIME,
        progress_folder=checkpoint_dir,
        stop_after="clean",
    )
    rebuild.rebuild_warehouse(
        spark, raw_table, name_pool_table, tables, progress_folder=checkpoint_dir
    )
    return rebuild.get_rebuild_status(spark, tables, checkpoint_dir)


def quarantine_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine cleaned rows that violate the fact schema, and list each invalid column with its rejection reason."""
    cleaned_df = build_warehouse_rows(load(spark, data_dir, "policies_pii"), RUN_TIME)
    rejected_df = star.quarantine_facts(
        cleaned_df, Workspace(spark).table("rejected_facts")
    ).table
    return rejected_df.select(
        KEY, PLATE, CONTRACT_START, LAST_RENEWAL, F.inline("faults")
    )


def append_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append policies_typed to the fact table, and compare row counts per partition before and after."""
    workspace = Workspace(spark)
    fact_table = _store_facts(workspace, data_dir)
    before_df = materialize(
        _aggregate_by_start_date(
            spark.table(fact_table), "rows_before", "premium_before"
        )
    )
    enriched_df = default_identities(spark, data_dir).attach(
        load(spark, data_dir, "policies_typed")
    )
    updated_df = star.append_facts(
        build_warehouse_rows(enriched_df, RUN_TIME),
        fact_table,
        workspace.table("rejected_facts"),
        RUN_TIME,
    )
    after_df = _aggregate_by_start_date(updated_df, "rows_after", "premium_after")
    return _join_before_and_after(
        before_df, after_df, "rows_before", "rows_after", "premium_after"
    )


def read_fact_start_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2022, 12, 31),
) -> DataFrame:
    """Summarize the contracts that started in a date range, using partition pruning on the fact table."""
    return summarize_contract_starts(
        spark.table(_store_facts(Workspace(spark), data_dir)), first_day, last_day
    )


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table in batches by risk type, compact it, and count each partition's files before and after."""
    fact_table = Workspace(spark).table("fact_policy_activity")
    create_table(spark, fact_table, FACT_SCHEMA, [CONTRACT_START])
    facts_df = materialize(
        fact_rows(clean_rows(spark, data_dir, "policies_pii"), RUN_TIME)
    )
    batch_id_col = F.when(
        F.col("Type_risk").between(1, 4), F.col("Type_risk")
    ).otherwise(5)
    for batch_id in range(1, 6):
        append_rows(facts_df.where(batch_id_col == batch_id), fact_table)

    before_df = materialize(
        get_partition_file_stats(spark, fact_table).select(
            CONTRACT_START, F.col("files").alias("files_before")
        )
    )
    totals_df = _aggregate_by_start_date(
        compact_table(spark, fact_table).table, "policy_rows", "premium"
    )
    after_df = get_partition_file_stats(spark, fact_table).select(
        CONTRACT_START, F.col("files").alias("files_after")
    )
    return totals_df.join(before_df, CONTRACT_START).join(after_df, CONTRACT_START)


def refresh_fact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply policy_feed to the fact table, and compare row counts and premiums per partition before and after."""
    workspace = Workspace(spark)
    fact_table = _store_facts(workspace, data_dir)
    before_df = materialize(
        _aggregate_by_start_date(
            spark.table(fact_table), "rows_before", "premium_before"
        )
    )
    missing_key_table = workspace.table("keyless_messages")
    rejected_table = workspace.table("rejected_facts")
    updated_df = refresh_facts(
        load(spark, data_dir, "policy_feed"),
        fact_table,
        missing_key_table,
        rejected_table,
        RUN_TIME,
    )
    after_df = _aggregate_by_start_date(updated_df, "rows_after", "premium_after")
    return _join_before_and_after(
        before_df,
        after_df,
        "rows_before",
        "rows_after",
        "premium_before",
        "premium_after",
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate dimension keys and their conflicting attributes."""
    cleaned_df = clean_rows(spark, data_dir, "policies_pii")
    return star_health.find_key_conflicts(
        customer_rows(cleaned_df, RUN_TIME), vehicle_rows(cleaned_df, RUN_TIME)
    )


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan facts, and measure how much join fan-out from duplicate dimension keys would inflate premiums."""
    cleaned_df = clean_rows(spark, data_dir, "policies_pii")
    facts_df = fact_rows(cleaned_df, RUN_TIME, ["customer_id", "vehicle_id", "Premium"])
    return star_health.check_referential_integrity(
        facts_df,
        customer_rows(cleaned_df, RUN_TIME),
        vehicle_rows(cleaned_df, RUN_TIME),
    )


def reconcile_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and premiums between policies_pii and the fact table."""
    raw_df = star_health.with_raw_amount(load(spark, data_dir, "policies_pii"))
    return star_health.premium_reconciliation(
        clean(raw_df, WAREHOUSE_PROFILE, RUN_TIME, typed_dates=True)
    )
