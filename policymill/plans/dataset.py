"""The standard dataset: a directory with one `<table>.parquet` for each of these tables.

policies_raw        the 30 policy columns as exported, mostly strings
policies_pii        the same columns plus five PII columns
policies_typed      a source with its own inferred types
policy_feed         change feed for policies_pii
policy_csv_lines    raw lines of the delivered CSV files
broker_csv_lines    raw lines of CSV files with custom columns
name_pool           names used to generate synthetic identities
column_rules        user-defined rules for numeric columns
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from policymill.jobs.cleaning import build_warehouse_rows
from policymill.operators.cleaning import clean
from policymill.operators.identities import IdentityGenerator
from policymill.operators.lineage import with_lineage
from policymill.operators.star import fact_rows
from policymill.profiles import WAREHOUSE_PROFILE
from policymill.session import tune_partition_discovery
from policymill.sources.scratch import Workspace
from policymill.sources.tables import register_files, replace_table

RUN_TIME = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table from Parquet."""
    return tune_partition_discovery(spark).read.parquet(f"{data_dir}/{table}.parquet")


def register(workspace: Workspace, data_dir: str, table: str) -> str:
    """Register a dataset table in the workspace's database and return the registered name."""
    return register_files(
        tune_partition_discovery(workspace.spark),
        workspace.table(table),
        f"{data_dir}/{table}.parquet",
        "parquet",
    )


def default_identities(spark: SparkSession, data_dir: str) -> IdentityGenerator:
    """Create an identity generator from the dataset's name pool, with the default seed and locale."""
    return IdentityGenerator(load(spark, data_dir, "name_pool"))


def clean_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Apply the warehouse profile to a table, with lineage and typed dates. Only columns used downstream are cleaned."""
    return with_lineage(
        clean(
            load(spark, data_dir, table), WAREHOUSE_PROFILE, RUN_TIME, typed_dates=True
        ),
        RUN_TIME,
    )


def facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build the given fact columns from policies_pii without writing a table."""
    return fact_rows(clean_rows(spark, data_dir, "policies_pii"), RUN_TIME, columns)


def store_clean(
    workspace: Workspace, data_dir: str, table: str = "policies_pii"
) -> str:
    """Write the cleaned version of a table to the workspace and return its name."""
    target_table = workspace.table(f"{table}_clean")
    replace_table(
        build_warehouse_rows(load(workspace.spark, data_dir, table), RUN_TIME),
        target_table,
    )
    return target_table
