"""Resumable end-to-end pipeline from the raw table to the star schema."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from policymill.clock import to_utc
from policymill.jobs.cleaning import clean_table
from policymill.jobs.identities import enrich_table
from policymill.jobs.outcome import JobResult, finish_job
from policymill.jobs.star import (
    STAR_KEYS,
    StarTables,
    load_dim_customer,
    load_dim_vehicle,
    load_fact,
    count_rows_and_keys,
)
from policymill.operators.frames import require_columns, union_all
from policymill.operators.identities import DEFAULT_LOCALE, DEFAULT_SEED
from policymill.schema import FACT_SCHEMA, KEY
from policymill.session import run_concurrently
from policymill.sources.files import exists
from policymill.sources.tables import (
    read_table,
    register_files,
    get_table_details,
    table_exists,
)

log = logging.getLogger(__name__)

# Each stage builds the table of the same name. Stages in a wave depend only on earlier waves.
WAVES = (
    ("enriched",),
    ("clean",),
    ("fact_policy_activity", "dim_customer", "dim_vehicle"),
)
STAGE_KEYS = {"enriched": KEY, "clean": KEY, **STAR_KEYS}

_PROGRESS_SCHEMA = """
    built_in_run int, run_time string, location string, table_format string, required array<string>,
    stored_rows bigint, stage string
"""


class StageError(RuntimeError):
    """Raised when a rebuild stage fails, with the original exception chained as the cause."""


@dataclass(frozen=True)
class WarehouseTables(StarTables):
    """The names of all tables that a rebuild writes."""

    enriched: str
    clean: str


def read_progress(spark: SparkSession, progress_folder: str | None) -> dict[str, Row]:
    """Return each completed stage's progress record: built_in_run, run_time, stored_rows and table metadata."""
    if progress_folder is None or not exists(spark, progress_folder):
        return {}
    records = spark.read.schema(_PROGRESS_SCHEMA).json(progress_folder)
    return {
        record.stage: record
        for record in records.where(F.col("stage").isin(*STAGE_KEYS)).collect()
    }


def _record_stage(
    spark: SparkSession,
    progress_folder: str,
    stage: str,
    **facts: int | str | list[str],
) -> None:
    record = spark.range(1, numPartitions=1).select(
        *[F.lit(value).alias(name) for name, value in facts.items()]
    )
    record.write.json(f"{progress_folder}/stage={stage}", mode="overwrite")


def rebuild_warehouse(
    spark: SparkSession,
    source: str,
    name_pool: str,
    tables: WarehouseTables,
    seed: int = DEFAULT_SEED,
    locale: str = DEFAULT_LOCALE,
    run_time: datetime | None = None,
    progress_folder: str | None = None,
    stop_after: str | None = None,
    table_format: str | None = None,
) -> JobResult:
    """Enrich and clean the raw table, then load the star schema. Returns the fact table and row counts per stage.

    A failed stage raises StageError, and no later wave starts.

    Args:
        progress_folder: Where completed stages are recorded; use a new folder for each rebuild. Pass the folder
            of a stopped or failed run to resume it: its completed tables and run time are reused, and partial
            output is overwritten. Tables missing from the catalog are re-registered from their progress records.
        stop_after: "enriched" or "clean", to stop after that stage and return its table.
        table_format: The format of all tables, such as "parquet" or "orc".
    """
    if stop_after not in (None, "enriched", "clean"):
        raise ValueError(
            f"a run can stop after 'enriched' or 'clean', not {stop_after!r}"
        )
    completed = read_progress(spark, progress_folder)
    if "enriched" in completed:
        run_time = datetime.fromisoformat(completed["enriched"].run_time)
    else:
        require_columns(spark.table(source), [KEY])
        run_time = to_utc(run_time)
    run_number = 1 + max(
        (record.built_in_run for record in completed.values()), default=0
    )

    def build_enriched_table() -> int:
        result = enrich_table(
            spark,
            source,
            tables.enriched,
            name_pool,
            seed,
            locale,
            table_format,
            count_ids=False,
        )
        return result.counts["rows"]

    def build_clean_table() -> int:
        result = clean_table(
            spark, tables.enriched, tables.clean, run_time, table_format=table_format
        )
        return result.counts["rows_after"]

    def build_star_table(
        load_fn: Callable[[DataFrame, StarTables, datetime, str | None], JobResult],
    ) -> int:
        return load_fn(
            spark.table(tables.clean), tables, run_time, table_format
        ).counts["loaded_rows"]

    builders: dict[str, Callable[[], int]] = {
        "enriched": build_enriched_table,
        "clean": build_clean_table,
        "dim_customer": partial(build_star_table, load_dim_customer),
        "dim_vehicle": partial(build_star_table, load_dim_vehicle),
        "fact_policy_activity": partial(build_star_table, load_fact),
    }

    def run_stage(stage: str) -> int:
        table = getattr(tables, stage)
        if record := completed.get(stage):
            if not table_exists(spark, table):
                register_files(
                    spark,
                    table,
                    record.location,
                    record.table_format,
                    record.required or (),
                )
            return record.stored_rows
        try:
            row_count = builders[stage]()
        except Exception as error:
            log.error("stage %s failed: %s", stage, error)
            raise StageError(f"stage {stage} failed") from error
        if progress_folder is not None:
            details = get_table_details(spark, table)
            metadata = dict(
                built_in_run=run_number,
                run_time=run_time.isoformat(),
                stored_rows=row_count,
            )
            metadata |= dict(
                location=details.location,
                table_format=details.table_format,
                required=details.required,
            )
            _record_stage(spark, progress_folder, stage, **metadata)
        return row_count

    counts: dict[str, int] = {}
    for wave in WAVES:
        counts.update(
            zip(
                wave,
                run_concurrently(spark, *[partial(run_stage, stage) for stage in wave]),
            )
        )
        if stop_after in wave:
            return finish_job(
                getattr(tables, stop_after),
                spark.table(getattr(tables, stop_after)),
                **counts,
            )
    return finish_job(
        tables.fact_policy_activity,
        read_table(spark, tables.fact_policy_activity, FACT_SCHEMA),
        **counts,
    )


def get_rebuild_status(
    spark: SparkSession, tables: WarehouseTables, progress_folder: str
) -> DataFrame:
    """Return one row per completed stage, with its run number and its table's current row and distinct key counts."""
    completed = read_progress(spark, progress_folder)
    if not completed:
        raise ValueError(f"no finished stage is recorded in {progress_folder}")
    return union_all(
        count_rows_and_keys(
            spark.table(getattr(tables, stage)), STAGE_KEYS[stage]
        ).select(
            F.lit(stage).alias("stage"),
            F.lit(record.built_in_run).alias("built_in_run"),
            "*",
        )
        for stage, record in completed.items()
    )
