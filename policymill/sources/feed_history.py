"""History tables that track which feed messages changed or deleted a target table's policy years."""

from pyspark.sql import DataFrame, SparkSession

from policymill.sources.tables import get_table_details, table_exists


def get_history_table_name(spark: SparkSession, table: str) -> str:
    """Return the history table name for `table`. A full reload starts a new history; conversions and rewrites don't."""
    return f"{table}__changes_{get_table_details(spark, table).load_id}"


def read_history(spark: SparkSession, table: str) -> DataFrame | None:
    """Read the policy year key, `changed_at`, `message_id` and `is_deleted` of each applied message.

    Returns None if no feed has been applied yet.
    """
    history_table = get_history_table_name(spark, table)
    return spark.table(history_table) if table_exists(spark, history_table) else None
