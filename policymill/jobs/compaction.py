"""Compact the small files that repeated appends leave in a partitioned table.

Only undersized files (below half the target size) are read. If all files in a partition are undersized, Spark
overwrites the whole partition. Otherwise the larger files are left untouched: the compacted files are moved in, and
the undersized ones are moved to a backup table. These moves are journaled first, so that the next compaction can
complete them after a crash.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymill.jobs.outcome import JobResult, finish_job
from policymill.operators.joins import broadcast_if_small, join_lookup
from policymill.sources import files
from policymill.sources.tables import (
    find_unused_location,
    build_partition_filter,
    overwrite_partitions,
    partition_columns,
    collect_partition_values,
    read_table,
    register_files,
    generate_backup_name,
    get_table_details,
    get_table_location,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024
_MAX_PASSES = 8


def _list_data_files(spark: SparkSession, table: str) -> DataFrame:
    """Return the `path`, `length` and partition values of each data file without opening it."""
    schema = spark.table(table).schema
    partition_cols = [
        F.col(name).cast(schema[name].dataType).alias(name)
        for name in partition_columns(spark, table)
    ]
    files_df = spark.read.format("binaryFile").load(get_table_location(spark, table))
    # With no partition folders, the listing lacks the partition columns; the union with an empty DataFrame adds them.
    aligned_df = files_df.unionByName(
        spark.table(table).select(*partition_cols).limit(0), allowMissingColumns=True
    )
    return aligned_df.select("path", "length", *partition_cols).dropna()


def get_partition_file_stats(spark: SparkSession, table: str) -> DataFrame:
    """Return the data file count (`files`) and total size (`bytes`) for each partition of a table."""
    aggregations = F.count("*").alias("files"), F.sum("length").alias("bytes")
    return (
        _list_data_files(spark, table)
        .groupBy(*partition_columns(spark, table))
        .agg(*aggregations)
    )


def _repartition_undersized_files(
    table: str,
    fragmented_df: DataFrame,
    partition_col: str,
    partition_values: list[str],
    target_bytes: int,
) -> DataFrame:
    """Read the undersized files of the given partitions and distribute each partition's rows across `wanted` tasks."""
    spark = fragmented_df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(fragmented_df.agg(F.sum("bytes")).first()[0] / target_bytes),
    )
    is_small = F.col("_metadata.file_size") < target_bytes / 2
    df = spark.table(table).where(
        build_partition_filter(partition_col, partition_values) & is_small
    )
    # Salt by row position, so identical rows are spread evenly and task retries produce the same assignment.
    salted_df = df.withColumn("_place", F.xxhash64(F.monotonically_increasing_id()))
    task_id = F.pmod(F.hash(partition_col), F.lit(num_tasks)) + F.pmod(
        "_place", "wanted"
    )
    return (
        join_lookup(salted_df, fragmented_df, [partition_col])
        .repartitionById(num_tasks, task_id.cast("int"))
        .select(*df.columns)
    )


def _complete_pending_moves(spark: SparkSession, table: str) -> None:
    details = get_table_details(spark, table)
    journal_path = f"{details.location}__compaction"
    if files.exists(spark, journal_path):
        moves_df = spark.read.parquet(f"{journal_path}/moves")
        backup_table, backup_path = moves_df.select("retired", "location").first()
        for move in moves_df.orderBy("step").toLocalIterator():
            if files.exists(spark, move.source):
                files.make_folder(spark, move.target.rpartition("/")[0])
                files.move(spark, move.source, move.target)
        if not spark.catalog.tableExists(backup_table):
            register_files(spark, backup_table, backup_path, details.table_format)
        files.move(spark, journal_path, f"{backup_path}/_compaction")
        spark.catalog.refreshTable(table)


def _swap_files(
    table: str, compacted_df: DataFrame, undersized_files_df: DataFrame
) -> None:
    spark = compacted_df.sparkSession
    details = get_table_details(spark, table)
    backup_table = generate_backup_name(table)
    journal_path = f"{details.location}__compaction"
    backup_path = find_unused_location(spark, backup_table)
    staging_path = f"{backup_path}__draft"
    compacted_df.write.save(
        staging_path, details.table_format, partitionBy=details.partition_by
    )

    def plan_moves(
        files_df: DataFrame, step: int, source: str, target: str
    ) -> DataFrame:
        path_cols = [
            F.concat_ws("/", F.lit(folder), F.substring_index("path", "/", -2))
            for folder in (source, target)
        ]
        return files_df.select(
            F.lit(step), *path_cols, F.lit(backup_table), F.lit(backup_path)
        )

    incoming_moves_df = plan_moves(
        spark.read.format("binaryFile").load(staging_path),
        1,
        journal_path,
        details.location,
    )
    moves_df = incoming_moves_df.union(
        plan_moves(undersized_files_df, 2, details.location, backup_path)
    )
    moves_df.toDF("step", "source", "target", "retired", "location").write.parquet(
        f"{staging_path}/moves"
    )
    files.move(spark, staging_path, journal_path)
    _complete_pending_moves(spark, table)


def _merge_undersized_files(spark: SparkSession, table: str, target_bytes: int) -> int:
    """Compact partitions with more undersized files than their size requires. Return the number of partitions rewritten."""
    (partition_col,) = partition_columns(spark, table)
    files_df = _list_data_files(spark, table)
    is_small = F.col("length") < target_bytes / 2
    fragmented_df = broadcast_if_small(
        files_df.groupBy(partition_col)
        .agg(
            F.count_if(is_small).alias("files"),
            F.sum(F.when(is_small, F.col("length"))).alias("bytes"),
            F.bool_and(is_small).alias("all_small"),
        )
        .withColumn("wanted", F.ceil(F.col("bytes") / target_bytes))
        .where(F.col("files") > F.col("wanted"))
    )
    if mixed_partitions := collect_partition_values(
        fragmented_df.where(~F.col("all_small")), partition_col
    ):
        undersized_files_df = files_df.where(
            is_small & build_partition_filter(partition_col, mixed_partitions)
        )
        _swap_files(
            table,
            _repartition_undersized_files(
                table, fragmented_df, partition_col, mixed_partitions, target_bytes
            ),
            undersized_files_df,
        )
    if all_small_partitions := collect_partition_values(
        fragmented_df.where("all_small"), partition_col
    ):
        overwrite_partitions(
            _repartition_undersized_files(
                table, fragmented_df, partition_col, all_small_partitions, target_bytes
            ),
            table,
        )
    return len(mixed_partitions) + len(all_small_partitions)


def compact_table(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> JobResult:
    """Compact each partition's undersized files into as few as the target size allows. Reports `partition_rewrites`.

    The table must be partitioned by a single non-null column. Rows, types and partitioning are preserved, and old
    files are kept until the new ones are fully written. Compacted files compress better, which may allow further
    compaction, so the job repeats until no partition needs it. A rerun is then a no-op.
    """
    read_table(spark, table)
    _complete_pending_moves(spark, table)
    total_rewrites = 0
    for _ in range(_MAX_PASSES):
        num_rewritten = _merge_undersized_files(spark, table, target_bytes)
        if not num_rewritten:
            return finish_job(
                table, spark.table(table), partition_rewrites=total_rewrites
            )
        total_rewrites += num_rewritten
    raise RuntimeError(
        f"{table} still has too many files; is it being written to, or do stray files lie in it?"
    )
