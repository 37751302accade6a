"""Queries that read, validate and write CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policymill.jobs.deliveries import (
    process_deliveries,
    process_with_own_columns,
    quarantine_malformed_input,
)
from policymill.plans.dataset import RUN_TIME, default_identities, load
from policymill.schema import PII_COLUMNS, POLICY_COLUMNS
from policymill.sources.csv_files import read_csv, write_csv
from policymill.sources.deliveries import Deliveries
from policymill.sources.line_archive import (
    read_archived_deliveries,
    restore_files,
    extract_restored_file_id,
)
from policymill.sources.scratch import Workspace


def _restore_inbox(
    workspace: Workspace, data_dir: str, archive_table: str = "policy_csv_lines"
) -> str:
    inbox_dir = workspace.folder("inbox")
    restore_files(load(workspace.spark, data_dir, archive_table), inbox_dir)
    return inbox_dir


def read_policy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files into the raw schema using each file's header, and quarantine malformed input."""
    workspace = Workspace(spark)
    deliveries = Deliveries.from_folder(spark, _restore_inbox(workspace, data_dir))
    quarantine_malformed_input(deliveries, workspace.folder("rejects"))
    return deliveries.records().select(
        extract_restored_file_id(F.col("file")).alias("file_id"), *POLICY_COLUMNS
    )


def process_policy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the delivered files, write CSV output and a change log, and read the output back."""
    workspace = Workspace(spark)
    inbox_dir = _restore_inbox(workspace, data_dir)
    output_dir, log_dir, rejects_dir = map(
        workspace.folder, ["output", "log", "rejects"]
    )
    return process_deliveries(
        spark,
        inbox_dir,
        output_dir,
        log_dir,
        rejects_dir,
        default_identities(spark, data_dir),
        RUN_TIME,
    ).table


def process_broker_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the broker files, and return one row per custom column value in the output."""
    workspace = Workspace(spark)
    inbox_dir = _restore_inbox(workspace, data_dir, "broker_csv_lines")
    output_dir, log_dir, rejects_dir = map(
        workspace.folder, ["output", "log", "rejects"]
    )
    process_with_own_columns(
        spark,
        inbox_dir,
        output_dir,
        log_dir,
        rejects_dir,
        default_identities(spark, data_dir),
        RUN_TIME,
    )

    read_schema = StructType.fromDDL(
        "ID bigint, Date_last_renewal string, Premium double"
    )
    output_df = Deliveries.from_folder(spark, output_dir).records(
        read_schema, with_layout=True
    )
    # Decode twice: the file name was URL-encoded once as a directory name and again as part of a URI.
    file_id = extract_restored_file_id(F.url_decode(F.url_decode("file"))).alias(
        "file_id"
    )
    exploded_df = output_df.select(
        file_id,
        *read_schema.names,
        F.explode("extras").alias("column_name", "clean_value")
    )
    return exploded_df.where(
        ~F.col("column_name").isin("", *POLICY_COLUMNS, *PII_COLUMNS)
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and count its empty, malformed, short and full lines."""
    deliveries = read_archived_deliveries(load(spark, data_dir, "policy_csv_lines"))
    return deliveries.validate().withColumnRenamed("file", "file_id")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types from all its values to detect schema drift."""
    deliveries = read_archived_deliveries(load(spark, data_dir, "policy_csv_lines"))
    return deliveries.infer_types().withColumnRenamed("file", "file_id")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the delivered files, inferring types from their values."""
    records_df = Deliveries.from_folder(
        spark, _restore_inbox(Workspace(spark), data_dir)
    ).typed_records(["file_id"])
    return records_df.withColumn(
        "file", extract_restored_file_id(F.col("file"))
    ).withColumnRenamed("file", "file_id")


def export_policy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export policies_pii as CSV files and read them back."""
    policies_df = load(spark, data_dir, "policies_pii")
    export_dir = Workspace(spark).folder("export")
    write_csv(policies_df, export_dir)
    return read_csv(spark, export_dir, policies_df.schema)
