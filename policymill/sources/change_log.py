"""Change log storage: a Parquet dataset partitioned by run date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from policymill.clock import to_utc


def get_log_partition_path(log_folder: str, run_time: datetime) -> str:
    """Return the path of the log partition for the run's UTC date."""
    return f"{log_folder}/run_date={to_utc(run_time).date()}"


def overwrite_log_partition(
    entries: DataFrame, log_folder: str, run_time: datetime
) -> None:
    """Overwrite the run date's partition with `entries`. A run with no entries clears the partition."""
    entries.drop("run_date").write.parquet(
        get_log_partition_path(log_folder, run_time), mode="overwrite"
    )


def read_log(spark: SparkSession, log_folder: str) -> DataFrame:
    """Read the full change log. Filtering on `run_date` enables partition pruning."""
    return spark.read.parquet(log_folder)
