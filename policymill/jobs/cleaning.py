"""Jobs that write cleaned tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from policymill.clock import to_utc
from policymill.jobs.outcome import JobResult, finish_job
from policymill.operators.audit import build_change_log
from policymill.operators.cleaning import clean
from policymill.operators.frames import existing_columns, union_all
from policymill.operators.lineage import MASKED_VERSION, UNMASKED_VERSION, with_lineage
from policymill.operators.masking import MaskingConfig, mask_columns
from policymill.profiles import AUDITED_PROFILE, WAREHOUSE_PROFILE, CleaningProfile
from policymill.schema import POLICY_COLUMNS
from policymill.session import run_concurrently
from policymill.sources.change_log import overwrite_log_partition
from policymill.sources.tables import read_table, replace_table, store_table, swap_table


def build_warehouse_rows(
    raw_df: DataFrame,
    run_time: datetime,
    profile: CleaningProfile = WAREHOUSE_PROFILE,
    masking: MaskingConfig | None = None,
    version_suffix: str | None = None,
) -> DataFrame:
    """Clean the raw rows, add lineage columns and apply masking as the last step."""
    is_masked = masking is not None and (masking.hashed or masking.dropped)
    version_suffix = version_suffix or (
        MASKED_VERSION if is_masked else UNMASKED_VERSION
    )
    return mask_columns(
        with_lineage(clean(raw_df, profile, run_time), run_time, version_suffix),
        masking,
    )


def clean_table(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime | None = None,
    profile: CleaningProfile = WAREHOUSE_PROFILE,
    masking: MaskingConfig | None = None,
    version_suffix: str | None = None,
    table_format: str | None = None,
) -> JobResult:
    """Overwrite the data and schema of `target` with the cleaned `source`. Reports `rows_before` and `rows_after`.

    With `masking`, unmasked rows are never written. Row counts are collected in the same pass as the write.
    """
    input_metrics = Observation()
    raw_df = read_table(spark, source).observe(
        input_metrics, F.count("*").alias("rows")
    )
    rows_written = store_table(
        build_warehouse_rows(
            raw_df, to_utc(run_time), profile, masking, version_suffix
        ),
        target,
        table_format,
    )
    return finish_job(
        target,
        spark.table(target),
        rows_before=input_metrics.get.get("rows", 0),
        rows_after=rows_written,
    )


def audit_table(
    spark: SparkSession,
    source: str,
    target: str,
    log_folder: str,
    run_time: datetime | None = None,
    profile: CleaningProfile = AUDITED_PROFILE,
    table_format: str | None = None,
) -> JobResult:
    """Overwrite `target` with the cleaned `source` and the run date's change log with the repairs. Reports `rows`.

    No columns are added or dropped, and the job is idempotent.
    """
    raw_df, run_time = read_table(spark, source), to_utc(run_time)
    rows_written, _ = run_concurrently(
        spark,
        lambda: store_table(clean(raw_df, profile, run_time), target, table_format),
        lambda: overwrite_log_partition(
            build_change_log(raw_df, run_time, profile), log_folder, run_time
        ),
    )
    return finish_job(target, spark.table(target), rows=rows_written)


def clean_in_place(
    spark: SparkSession,
    table: str,
    run_time: datetime | None = None,
    allow_schema_change: bool = False,
) -> DataFrame:
    """Replace a table with its cleaned version under the same name.

    Cleaning a raw table changes its column types. Unless `allow_schema_change` is set, this raises
    SchemaChangeError and leaves the table unchanged.
    """
    return swap_table(
        build_warehouse_rows(read_table(spark, table), to_utc(run_time)),
        table,
        allow_schema_change,
    )


def clean_with_log(
    raw_df: DataFrame,
    log_folder: str,
    run_time: datetime | None = None,
    profile: CleaningProfile = AUDITED_PROFILE,
) -> DataFrame:
    """Overwrite the run date's change log partition with the repairs and return the cleaned rows."""
    run_time = to_utc(run_time)
    overwrite_log_partition(
        build_change_log(raw_df, run_time, profile), log_folder, run_time
    )
    return clean(raw_df, profile, run_time)


def consolidate_sources(
    sources: Mapping[str, DataFrame], target: str, run_time: datetime | None = None
) -> DataFrame:
    """Write the policy columns of several sources to one clean table, tagging each row with its `source_table`.

    Each source is cleaned before the union, because how a column is parsed depends on its type in that source.
    """
    run_time = to_utc(run_time)
    tagged_dfs = [
        source_df.select(
            F.lit(name).alias("source_table"),
            *existing_columns(source_df, POLICY_COLUMNS)
        )
        for name, source_df in sources.items()
    ]
    combined_df = union_all(
        clean(source_df, WAREHOUSE_PROFILE, run_time) for source_df in tagged_dfs
    )
    return replace_table(
        combined_df.select(
            "source_table", *existing_columns(combined_df, POLICY_COLUMNS)
        ),
        target,
    )
