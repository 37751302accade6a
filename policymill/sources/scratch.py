"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from policymill.sources.files import make_folder


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root folder for intermediate results, shared by all executors.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="policymill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and truncate its lineage. The data is on shared storage, so it survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder under the scratch root and return its fully qualified path."""
    return make_folder(spark, f"{get_scratch_root(spark)}/{prefix}_{uuid.uuid4().hex}")


def stage(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet for compression, column pruning and predicate pushdown."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection to free the shuffle files of staged DataFrames before the next large shuffle.

    Spark deletes shuffle files only after their plan is garbage-collected, which can otherwise take half an hour.
    """
    spark._jvm.System.gc()


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at `location` if it doesn't already exist."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{escaped_location}'")


class Workspace:
    """A new, empty database and folder for one run's tables and files."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.database = f"policymill_{uuid.uuid4().hex}"
        self.root = make_folder(spark, f"{get_scratch_root(spark)}/{self.database}")
        create_database(spark, self.database, self.folder("tables"))

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this workspace."""
        return f"{self.database}.{name}"

    def folder(self, name: str) -> str:
        """Return the path of a folder in this workspace."""
        return f"{self.root}/{name}"
