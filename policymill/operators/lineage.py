"""Lineage columns that record when a row was processed and which version of the rules was applied."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymill.clock import to_utc
from policymill.functions.columns import column
from policymill.operators.frames import existing_columns
from policymill.schema import LAST_RENEWAL

# Suffixes appended to the run date to form a data version.
UNMASKED_VERSION = "v1-DQ-Spark-NoMask"
MASKED_VERSION = "v1-DQ-Spark-Masked"


def _format_run_time(run_time: datetime) -> str:
    return f"{to_utc(run_time):%Y-%m-%d %H:%M:%S}"


def format_data_version(run_time: datetime, suffix: str = UNMASKED_VERSION) -> str:
    """The version label of a run, such as '2025-06-01-v1-DQ-Spark-NoMask'."""
    return f"{to_utc(run_time).date()}-{suffix}"


def with_processing_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set `Processing_Timestamp` to the run time in UTC, as a string with second precision."""
    return df.withColumn("Processing_Timestamp", F.lit(_format_run_time(run_time)))


def with_data_version(
    df: DataFrame, run_time: datetime, suffix: str = UNMASKED_VERSION
) -> DataFrame:
    """Set `Data_Version` to the run's version label."""
    return df.withColumn("Data_Version", F.lit(format_data_version(run_time, suffix)))


def with_last_modified(
    df: DataFrame, run_time: datetime, source: str = LAST_RENEWAL
) -> DataFrame:
    """Add `Last_Modified` if it doesn't exist, using the `source` date column and falling back to the run time."""
    if existing_columns(df, ["Last_Modified"]):
        return df
    source_columns = [
        column(name).cast("string") for name in existing_columns(df, [source])
    ]
    return df.withColumn(
        "Last_Modified", F.coalesce(*source_columns, F.lit(_format_run_time(run_time)))
    )


def with_lineage(
    df: DataFrame, run_time: datetime, version_suffix: str = UNMASKED_VERSION
) -> DataFrame:
    """Add `Processing_Timestamp`, `Data_Version` and `Last_Modified` to a cleaned table."""
    return (
        df.transform(with_processing_timestamp, run_time)
        .transform(with_data_version, run_time, version_suffix)
        .transform(with_last_modified, run_time)
    )


def with_load_timestamps(dimension: DataFrame, run_time: datetime) -> DataFrame:
    """Set the created and updated timestamps of dimension rows to the run time."""
    load_timestamp = F.lit(to_utc(run_time))
    return dimension.withColumns(
        {"dw_created_timestamp": load_timestamp, "dw_updated_timestamp": load_timestamp}
    )
