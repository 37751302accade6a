"""Streaming jobs for raw policy rows and delivered CSV files."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from policymill.jobs.cleaning import build_warehouse_rows
from policymill.jobs.deliveries import clean_and_enrich_records
from policymill.operators.audit import build_change_log
from policymill.operators.frames import union_all
from policymill.operators.identities import IdentityGenerator
from policymill.schema import KEY, PII_COLUMNS, POLICY_COLUMNS, CONTRACT_START
from policymill.session import run_concurrently
from policymill.sources.change_log import get_log_partition_path
from policymill.sources.csv_files import read_csv, write_csv
from policymill.sources.deliveries import (
    Deliveries,
    list_empty_files,
    with_line_metadata,
)
from policymill.sources.files import make_folder
from policymill.streaming.runner import StreamOptions, build_append_writer


def enrich_and_clean(
    raw: DataFrame, identities: IdentityGenerator, run_time: datetime
) -> DataFrame:
    """Attach identities to raw batch or streaming rows and clean them using the warehouse profile."""
    return build_warehouse_rows(identities.attach(raw), run_time)


def start_enrich_and_clean(
    raw: DataFrame,
    identities: IdentityGenerator,
    clean_folder: str,
    run_time: datetime,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a stateless query that enriches and cleans each row and appends it to a Parquet directory exactly once."""
    return options.start(
        raw.sparkSession,
        build_append_writer(enrich_and_clean(raw, identities, run_time), clean_folder),
    )


@dataclass(frozen=True)
class DeliveryFolders:
    """Paths for the delivery stream's output (CSV) and its change log, malformed lines and files seen (Parquet)."""

    output: str
    log: str
    malformed_lines: str
    files_seen: str


def start_deliveries(
    spark: SparkSession,
    inbox: str,
    identities: IdentityGenerator,
    folders: DeliveryFolders,
    run_time: datetime,
    options: StreamOptions,
) -> StreamingQuery:
    """Watch `inbox`, and clean, enrich and log each new CSV file. Files must be delivered atomically.

    Every row records its source in the `file` column. Each micro-batch writes to its own subdirectories and
    overwrites them on retry, making the writes idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        seen_files_df = session.read.schema("file string, batch bigint").parquet(
            folders.files_seen
        )
        new_empty_files_df = list_empty_files(session, inbox).join(
            seen_files_df.where(F.col("batch") < batch_id), "file", "left_anti"
        )
        deliveries = Deliveries.from_lines(batch_df, new_empty_files_df)
        records_df = deliveries.records()
        batch_dir = f"batch={batch_id}"
        change_log_df = build_change_log(
            records_df, run_time, context=("file", KEY, CONTRACT_START)
        ).drop("run_date")
        run_concurrently(
            session,
            lambda: write_csv(
                clean_and_enrich_records(records_df, identities, run_time),
                f"{folders.output}/{batch_dir}",
            ),
            lambda: change_log_df.write.parquet(
                f"{get_log_partition_path(folders.log, run_time)}/{batch_dir}",
                "overwrite",
            ),
            lambda: deliveries.malformed_lines().write.parquet(
                f"{folders.malformed_lines}/{batch_dir}", "overwrite"
            ),
            lambda: deliveries.files().write.parquet(
                f"{folders.files_seen}/{batch_dir}", "overwrite"
            ),
        )

    for folder in vars(folders).values():
        make_folder(spark, folder)
    lines_df = with_line_metadata(
        spark.readStream.text(inbox, recursiveFileLookup=True)
    )
    return options.start(spark, lines_df.writeStream.foreachBatch(process_batch))


def summarize_deliveries(spark: SparkSession, folders: DeliveryFolders) -> DataFrame:
    """Return each seen file's acceptance status and its counts of stored records, malformed lines and log entries."""

    def read_parquet(folder: str, schema: str = "file string") -> DataFrame:
        return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)

    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in ("file", *POLICY_COLUMNS, *PII_COLUMNS)
        ]
    )
    outputs = {
        "records": read_csv(spark, folders.output, string_schema),
        "quarantined_lines": read_parquet(folders.malformed_lines),
        "log_entries": read_parquet(folders.log),
    }
    tagged_dfs = [
        df.select("file", F.lit(name).alias("output")) for name, df in outputs.items()
    ]
    count_exprs = [F.count_if(F.col("output") == name).alias(name) for name in outputs]
    return (
        union_all(
            [
                read_parquet(folders.files_seen, "file string, accepted boolean"),
                *tagged_dfs,
            ]
        )
        .groupBy("file")
        .agg(F.bool_and("accepted").alias("accepted"), *count_exprs)
    )
