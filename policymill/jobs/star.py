"""Jobs that load the star schema from a clean table. A failed load leaves existing tables unchanged."""

from dataclasses import dataclass, fields
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policymill.clock import to_utc
from policymill.functions.numbers import total
from policymill.jobs.outcome import JobResult, finish_job
from policymill.operators import star
from policymill.operators.frames import union_all
from policymill.operators.partitioning import rebalance_for_write
from policymill.schema import (
    DIM_CUSTOMER_SCHEMA,
    DIM_VEHICLE_SCHEMA,
    FACT_SCHEMA,
    CONTRACT_START,
)
from policymill.session import cached, run_concurrently
from policymill.sources.feed_history import read_history
from policymill.sources.scratch import materialize
from policymill.sources.tables import (
    StagedTable,
    append_with_schema_evolution,
    append_rows,
    convert_table,
    stage_table,
    read_table,
    get_required_columns,
    swap_table,
)

# Key column of each dimension and fact table.
STAR_KEYS = {
    "dim_customer": "customer_id",
    "dim_vehicle": "vehicle_id",
    "fact_policy_activity": "customer_id",
}


class InvalidRowsError(ValueError):
    """Raised when a row fails validation during a strict load."""


@dataclass(frozen=True)
class StarTables:
    """The names of the star schema tables and their quarantine tables."""

    dim_customer: str
    dim_vehicle: str
    fact_policy_activity: str
    rejected_vehicles: str
    rejected_facts: str

    @classmethod
    def in_database(cls, database: str) -> Self:
        """Return the default table names, qualified with `database`."""
        return cls(**{field.name: f"{database}.{field.name}" for field in fields(cls)})


def _stage_star_table(
    df: DataFrame,
    name: str,
    table_format: str | None,
    schema: StructType = StructType(),
) -> StagedTable:
    partition_by = [CONTRACT_START] if schema is FACT_SCHEMA else []
    return stage_table(
        rebalance_for_write(df, partition_by),
        name,
        table_format,
        partition_by,
        get_required_columns(schema),
    )


@dataclass(frozen=True)
class _StagedLoad:
    """A staged dimension or fact table and, where applicable, its staged quarantine table."""

    schema: StructType
    loaded: StagedTable
    rejected: StagedTable | None = None

    def publish(self) -> JobResult:
        loaded_count = self.loaded.publish()
        rejected_count = self.rejected.publish() if self.rejected else 0
        df = read_table(self.loaded.spark, self.loaded.name, self.schema)
        return finish_job(
            self.loaded.name, df, loaded_rows=loaded_count, rejected_rows=rejected_count
        )


def _stage_customers(
    clean: DataFrame, tables: StarTables, run_time: datetime, table_format: str | None
) -> _StagedLoad:
    customers = star.customer_rows(clean, run_time)
    return _StagedLoad(
        DIM_CUSTOMER_SCHEMA,
        _stage_star_table(
            customers, tables.dim_customer, table_format, DIM_CUSTOMER_SCHEMA
        ),
    )


def _stage_vehicles(
    clean: DataFrame, tables: StarTables, run_time: datetime, table_format: str | None
) -> _StagedLoad:
    with cached(star.select_distinct_vehicles(clean)) as vehicles:
        staged_tables = run_concurrently(
            clean.sparkSession,
            lambda: _stage_star_table(
                star.build_valid_vehicle_rows(vehicles, run_time),
                tables.dim_vehicle,
                table_format,
                DIM_VEHICLE_SCHEMA,
            ),
            lambda: _stage_star_table(
                star.rejected_vehicles(vehicles), tables.rejected_vehicles, table_format
            ),
        )
    return _StagedLoad(DIM_VEHICLE_SCHEMA, *staged_tables)


def _stage_facts(
    clean: DataFrame, tables: StarTables, run_time: datetime, table_format: str | None
) -> _StagedLoad:
    staged_tables = run_concurrently(
        clean.sparkSession,
        lambda: _stage_star_table(
            star.fact_rows(clean, run_time),
            tables.fact_policy_activity,
            table_format,
            FACT_SCHEMA,
        ),
        lambda: _stage_star_table(
            star.rejected_facts(clean), tables.rejected_facts, table_format
        ),
    )
    return _StagedLoad(FACT_SCHEMA, *staged_tables)


def _require_valid_facts(clean: DataFrame, tables: StarTables) -> None:
    if invalid_row := star.rejected_facts(clean).select("faults").first():
        raise InvalidRowsError(
            f"{tables.fact_policy_activity} was not loaded, because a row has {invalid_row.faults}"
        )


def load_dim_customer(
    clean: DataFrame,
    tables: StarTables,
    run_time: datetime,
    table_format: str | None = None,
) -> JobResult:
    """Create or replace the customer dimension. Reports `loaded_rows` and `rejected_rows` (always 0)."""
    return _stage_customers(clean, tables, run_time, table_format).publish()


def load_dim_vehicle(
    clean: DataFrame,
    tables: StarTables,
    run_time: datetime,
    table_format: str | None = None,
) -> JobResult:
    """Create or replace the vehicle dimension and its quarantine table. Reports `loaded_rows` and `rejected_rows`."""
    return _stage_vehicles(clean, tables, run_time, table_format).publish()


def quarantine_facts(
    clean: DataFrame, rejected_table: str, table_format: str | None = None
) -> JobResult:
    """Write clean rows that fail fact validation, with all columns plus `faults`. Reports `rejected_rows`."""
    rejected_count = _stage_star_table(
        star.rejected_facts(clean), rejected_table, table_format
    ).publish()
    return finish_job(
        rejected_table,
        clean.sparkSession.table(rejected_table),
        rejected_rows=rejected_count,
    )


def load_fact(
    clean: DataFrame,
    tables: StarTables,
    run_time: datetime,
    table_format: str | None = None,
    strict: bool = False,
) -> JobResult:
    """Create or replace the fact table, partitioned by contract start. Reports `loaded_rows` and `rejected_rows`.

    Invalid rows are quarantined. With `strict`, an invalid row raises InvalidRowsError before any table is modified.
    """
    if strict:
        _require_valid_facts(clean, tables)
    return _stage_facts(clean, tables, run_time, table_format).publish()


def append_facts(
    clean: DataFrame, fact_table: str, rejected_table: str, run_time: datetime
) -> DataFrame:
    """Append another source's clean rows to the fact table without rewriting existing files, and return the table.

    Columns missing from the source are set to null. Invalid rows are appended to `rejected_table`.
    """
    append_with_schema_evolution(star.rejected_facts(clean), rejected_table)
    append_rows(star.fact_rows(clean, run_time), fact_table)
    return read_table(clean.sparkSession, fact_table, FACT_SCHEMA)


def recover_facts(
    spark: SparkSession, tables: StarTables, run_time: datetime | None = None
) -> DataFrame:
    """Impute rejected rows' keys from loaded rows of the same contract, and move now-valid rows to the fact table.

    Returns all previously quarantined rows, as described in `operators.star.impute_rejected_keys`. Unrecovered rows
    stay quarantined with their `outcome`, as do rows whose policy year the feed has since replaced or
    deleted. Existing fact files are not rewritten, and rerunning adds no rows.
    """
    facts, rejects = (
        read_table(spark, name)
        for name in (tables.fact_policy_activity, tables.rejected_facts)
    )
    imputed = materialize(
        star.impute_rejected_keys(
            rejects, facts, read_history(spark, tables.fact_policy_activity)
        )
    )
    is_recovered = F.col("outcome") == "recovered"
    # Replace the quarantine table first: if the append then fails, its previous version still has the rows.
    swap_table(
        rebalance_for_write(imputed.where(~is_recovered)),
        tables.rejected_facts,
        allow_schema_change=True,
    )
    append_rows(
        star.fact_rows(imputed.where(is_recovered), to_utc(run_time)),
        tables.fact_policy_activity,
    )
    return imputed


def convert_star(spark: SparkSession, tables: StarTables, table_format: str) -> None:
    """Convert both dimensions and the fact table to another table format, leaving the data unchanged."""
    run_concurrently(
        spark,
        *[
            partial(convert_table, spark, getattr(tables, name), table_format)
            for name in STAR_KEYS
        ],
    )


def count_rows_and_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with the row count (`stored_rows`) and distinct non-null key count (`distinct_keys`)."""
    return (
        df.groupBy(key)
        .count()
        .agg(total("count").alias("stored_rows"), F.count(key).alias("distinct_keys"))
    )


def load_star(
    spark: SparkSession,
    clean_table: str,
    tables: StarTables,
    run_time: datetime | None = None,
    table_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild both dimensions and the fact table with the same run time. Rows are counted during the write.

    All tables are staged before any is published, so a failed write never leaves new dimensions with stale facts.
    Returns a row per table with its source_rows, loaded_rows, rejected_rows and distinct_keys.
    """
    clean = read_table(spark, clean_table)
    if strict:
        _require_valid_facts(clean, tables)
    stage_args = clean, tables, to_utc(run_time), table_format
    writes = [
        partial(stage_fn, *stage_args)
        for stage_fn in (_stage_customers, _stage_vehicles, _stage_facts)
    ]
    results = [load.publish() for load in run_concurrently(spark, *writes)]
    source_rows = sum(results[-1].counts.values())
    return union_all(
        count_rows_and_keys(result.table, key).select(
            F.lit(name).alias("table_name"),
            F.lit(source_rows).cast("bigint").alias("source_rows"),
            *[
                F.lit(count).cast("bigint").alias(metric)
                for metric, count in result.counts.items()
            ],
            "distinct_keys",
        )
        for (name, key), result in zip(STAR_KEYS.items(), results)
    )
