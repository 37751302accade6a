"""Read, write and manage catalog tables.

Tables are external tables under their database's location, so renaming or dropping one doesn't move or delete files.
Write settings are stored as table options. Writes never change the session configuration, so jobs on
different tables can share a session.
"""

import json
import logging
import uuid
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policymill.functions.columns import column, quoted
from policymill.operators.conform import conform_to_schema
from policymill.operators.joins import hint_broadcast_or_shuffle_hash, join_lookup
from policymill.operators.partitioning import rebalance_for_write
from policymill.sources.files import exists

log = logging.getLogger(__name__)

_OVERWRITE_MODE = "partitionOverwriteMode"
_REQUIRED = "requiredColumns"
_LOAD_ID = "loadId"


class SchemaChangeError(ValueError):
    """Raised when the column names or types of incoming rows don't match the target table."""


class MissingValueError(ValueError):
    """Raised when incoming rows have nulls in required columns, which are listed in `columns`."""

    def __init__(self, table: str, columns: Sequence[str]):
        super().__init__(
            f"no row was added to {table}, because some have a null in {list(columns)}"
        )
        self.columns = list(columns)


@dataclass(frozen=True)
class TableDetails:
    """Storage metadata for a table. Versions derived from the same full load share a `load_id`."""

    location: str
    table_format: str
    partition_by: list[str]
    required: list[str]
    overwrites_by_partition: bool
    load_id: str


def get_table_details(spark: SparkSession, name: str) -> TableDetails:
    """Return the catalog metadata of an existing table."""
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    options = {
        option.lower(): value
        for option, value in metadata.get("storage_properties", {}).items()
    }
    return TableDetails(
        metadata["location"],
        metadata["provider"].lower(),
        metadata.get("partition_columns", []),
        json.loads(options.get(_REQUIRED.lower(), "[]")),
        options.get(_OVERWRITE_MODE.lower(), "").lower() == "dynamic",
        options.get(
            _LOAD_ID.lower(), f"{zlib.crc32(metadata['location'].encode()):08x}"
        ),
    )


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return a table's data directory. Each table version has its own."""
    return get_table_details(spark, name).location


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Return the names of a table's partition columns."""
    return get_table_details(spark, name).partition_by


def get_required_columns(schema: StructType) -> list[str]:
    """Return the names of the non-nullable columns in a schema."""
    return [field.name for field in schema if not field.nullable]


def _rename(spark: SparkSession, name: str, new_name: str) -> None:
    name_without_catalog = ".".join(new_name.split(".")[-2:])
    spark.sql(f"ALTER TABLE {name} RENAME TO {name_without_catalog}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether a table exists, completing any table swap that was interrupted between its two renames."""
    if spark.catalog.tableExists(name):
        return True
    if swap_interrupted := spark.catalog.tableExists(f"{name}__next"):
        _rename(spark, f"{name}__next", name)
    return swap_interrupted


def read_table(
    spark: SparkSession, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table. If `schema` is given, use its column order instead of placing partition columns last."""
    table_exists(spark, name)
    df = spark.table(name)
    return df if schema is None else df.select(*map(column, schema.names))


def find_unused_location(spark: SparkSession, name: str) -> str:
    """Return an unused path for a table under its database's location."""
    database, _, table = name.rpartition(".")
    db_metadata = spark.sql(
        f"DESCRIBE DATABASE {database or quoted(spark.catalog.currentDatabase())}"
    ).collect()
    default_path = (
        f"{unquote(dict(db_metadata)['Location'])}/{table.strip('`').lower()}"
    )
    return (
        f"{default_path}__{uuid.uuid4().hex[:12]}"
        if exists(spark, default_path)
        else default_path
    )


def generate_backup_name(name: str) -> str:
    """Generate a unique name for a backup of table `name`."""
    return f"{name}__before_{uuid.uuid4().hex[:12]}"


def list_auxiliary_tables(spark: SparkSession, name: str, kind: str = "") -> list[str]:
    """List the auxiliary tables matching `<name>__<kind>*`. For example, kind 'before' lists previous versions."""
    database, dot, table = name.rpartition(".")
    tables_df = spark.sql(
        f"SHOW TABLES {'IN ' + database if database else ''} LIKE '{table.strip('`')}__{kind}*'"
    )
    return [f"{database}{dot}{row.tableName}" for row in tables_df.collect()]


def build_partition_filter(partition_column: str, values: Iterable[object]) -> Column:
    """Build a partition filter. Values are passed as strings, as a date literal from October 1582 would be shifted."""
    return column(partition_column).isin([str(value) for value in values])


def collect_partition_values(df: DataFrame, partition_column: str) -> list[str]:
    """Collect the distinct partition values as strings. The result is no larger than what a catalog holds in memory."""
    return [
        row[0]
        for row in df.select(column(partition_column).cast("string"))
        .distinct()
        .collect()
    ]


def _build_table_options(required: Sequence[str]) -> dict[str, str]:
    return {_OVERWRITE_MODE: "dynamic", _REQUIRED: json.dumps(list(required))}


def register_files(
    spark: SparkSession,
    name: str,
    path: str,
    table_format: str | None = None,
    required: Sequence[str] = (),
) -> str:
    """Register existing files as external table `name` without copying them, and return the name."""
    spark.catalog.createTable(
        name, path, table_format, **_build_table_options(required)
    )
    if partition_columns(spark, name):
        spark.catalog.recoverPartitions(name)
    return name


@dataclass(frozen=True)
class StagedTable:
    """A fully written version of table `name` with row count `rows`. Any version it `replaces` is still live."""

    spark: SparkSession
    name: str
    rows: int
    replaces: bool

    def publish(self) -> int:
        """Promote this version to the live table and return its row count. No data files are modified."""
        if self.replaces:
            _rename(
                self.spark, self.name, backup_name := generate_backup_name(self.name)
            )
            _rename(self.spark, f"{self.name}__next", self.name)
            log.info("replaced %s; its previous version is %s", self.name, backup_name)
        return self.rows


def stage_table(
    df: DataFrame,
    name: str,
    table_format: str | None = None,
    partition_by: Sequence[str] = (),
    required: Sequence[str] = (),
    load_id: str | None = None,
) -> StagedTable:
    """Run the write phase of `store_table`, so that several tables can be fully written before any is replaced.

    A table's first version is written directly under its final name. A leftover unpublished staging table is renamed
    to a backup, so the catalog still tracks its files.
    """
    spark = df.sparkSession
    observation = Observation()
    target_exists = table_exists(spark, name)
    staging_name = f"{name}__next" if target_exists else name
    if target_exists:
        table_format = table_format or get_table_details(spark, name).table_format
        if spark.catalog.tableExists(staging_name):
            _rename(spark, staging_name, generate_backup_name(name))
    options = {
        **_build_table_options(required),
        _LOAD_ID: load_id or uuid.uuid4().hex[:12],
    }
    writer = df.observe(observation, F.count("*").alias("rows")).write.options(
        **options
    )
    writer.saveAsTable(
        staging_name,
        table_format,
        partitionBy=list(partition_by) or None,
        path=find_unused_location(spark, name),
    )
    return StagedTable(spark, name, observation.get.get("rows", 0), target_exists)


def store_table(
    df: DataFrame,
    name: str,
    table_format: str | None = None,
    partition_by: Sequence[str] = (),
    required: Sequence[str] = (),
    load_id: str | None = None,
) -> int:
    """Create or replace a table and return the number of rows written. `df` may read from the target table.

    The new version is staged alongside the old one and swapped in only once fully written. The old one is retained as
    `<name>__before_<id>` for active readers and rollback; the table owner must clean it up. If `table_format` is
    omitted, an existing table keeps its format and a new one uses the session default. If `load_id` is omitted, the
    write is treated as a new load.
    """
    return stage_table(
        df, name, table_format, partition_by, required, load_id
    ).publish()


def require_same_schema(df: DataFrame, name: str) -> None:
    """Raise SchemaChangeError if table `name` exists and its column names or types differ from those of `df`."""
    spark = df.sparkSession
    if table_exists(spark, name):
        schema_diff = set(df.dtypes) ^ set(spark.table(name).dtypes)
        if schema_diff:
            raise SchemaChangeError(
                f"the new rows differ from {name} in {sorted(dict(schema_diff))}"
            )


def replace_table(
    df: DataFrame, name: str, allow_schema_change: bool = True
) -> DataFrame:
    """Create or replace an unpartitioned table using `store_table`, and return the stored table."""
    if not allow_schema_change:
        require_same_schema(df, name)
    store_table(df, name)
    return df.sparkSession.table(name)


def swap_table(
    df: DataFrame,
    name: str,
    allow_schema_change: bool = False,
    table_format: str | None = None,
) -> DataFrame:
    """Replace and return an existing table, preserving its partitioning, required columns and load ID."""
    spark = df.sparkSession
    read_table(spark, name)
    if not allow_schema_change:
        require_same_schema(df, name)
    details = get_table_details(spark, name)
    store_table(
        df, name, table_format, details.partition_by, details.required, details.load_id
    )
    return spark.table(name)


def convert_table(spark: SparkSession, name: str, table_format: str) -> DataFrame:
    """Convert a table to `table_format`, preserving rows, types and partitioning. No-op if already in that format."""
    df = read_table(spark, name)
    details = get_table_details(spark, name)
    if details.table_format == table_format.lower():
        return df
    return swap_table(
        rebalance_for_write(df, details.partition_by), name, table_format=table_format
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    table_format: str | None = None,
) -> None:
    """Create or replace an empty table with the given schema. Non-nullable columns are marked as required."""
    store_table(
        conform_to_schema(spark.range(0), schema),
        name,
        table_format,
        partition_by,
        get_required_columns(schema),
    )


def _align_to_table_columns(df: DataFrame, name: str) -> DataFrame:
    require_same_schema(df, name)
    return df.select(*map(quoted, df.sparkSession.table(name).columns))


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows, rebalanced for file size, matching columns by name and preserving the table's partitioning.

    Raises MissingValueError without writing any rows if a required column contains a null.
    """
    aligned_df = _align_to_table_columns(df, name)
    details = get_table_details(df.sparkSession, name)
    if details.required:
        null_flags = aligned_df.agg(
            *[F.bool_or(column(col_name).isNull()) for col_name in details.required]
        ).first()
        if null_columns := [
            col_name
            for col_name, has_null in zip(details.required, null_flags)
            if has_null
        ]:
            raise MissingValueError(name, null_columns)
    rebalance_for_write(aligned_df, details.partition_by).write.insertInto(name)


def append_with_schema_evolution(
    df: DataFrame, name: str, once_per: Sequence[str] = ()
) -> None:
    """Append rows, creating the table or adding columns as needed. Columns missing from `df` are filled with nulls.

    Rows whose `once_per` key already exists in the table are skipped, making reruns idempotent.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        store_table(rebalance_for_write(df), name)
        return
    existing_columns = {col_name.lower() for col_name in spark.table(name).columns}
    if new_fields := [
        field for field in df.schema if field.name.lower() not in existing_columns
    ]:
        spark.sql(
            f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toNullable().toDDL()})"
        )
    target_df = spark.table(name)
    aligned_df = df.unionByName(target_df.limit(0), allowMissingColumns=True)
    append_rows(
        (
            join_lookup(
                aligned_df,
                target_df.select(*once_per).distinct(),
                once_per,
                "left_anti",
            )
            if once_per
            else aligned_df
        ),
        name,
    )


def _drop_partitions(
    spark: SparkSession, name: str, partition: str, values: Iterable[str]
) -> None:
    null_literals = ", ".join(
        "NULL" for col_name in spark.table(name).columns if col_name != partition
    )
    for value in values:
        partition_spec = f"PARTITION ({quoted(partition)} = {json.dumps(value)})"
        spark.sql(
            f"INSERT OVERWRITE {name} {partition_spec} SELECT {null_literals} WHERE false"
        )
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition_spec}")


def overwrite_partitions(
    df: DataFrame, name: str, drop_if_empty: Iterable[str] = ()
) -> None:
    """Overwrite the partitions present in `df`, and drop those in `drop_if_empty` for which `df` has no rows.

    The table must have a single, non-null partition column. `df` may read from the table: Spark stages the new files
    and swaps the partitions only after all tasks have succeeded.
    """
    spark = df.sparkSession
    observation = Observation()
    aligned_df = _align_to_table_columns(df, name)
    details = get_table_details(spark, name)
    if not details.overwrites_by_partition:
        raise ValueError(
            f"{name} lacks the table option {_OVERWRITE_MODE}=dynamic, so all its rows would be replaced"
        )
    (partition_column,) = details.partition_by
    partitions_metric = F.collect_set(column(partition_column).cast("string")).alias(
        "filled"
    )
    aligned_df.observe(observation, partitions_metric).write.insertInto(
        name, overwrite=True
    )
    _drop_partitions(
        spark,
        name,
        partition_column,
        set(drop_if_empty) - set(observation.get.get("filled", ())),
    )


def replace_rows_by_key(
    name: str, keys_df: DataFrame, rows: DataFrame | None = None
) -> None:
    """Delete the existing rows that match `keys_df` on all of its columns, and insert `rows`.

    Only partitions with deletes or inserts are rewritten. If the key includes the partition column, other partitions
    are pruned; otherwise, only the key columns are scanned to find the affected ones. Partitions with inserts are
    rewritten anyway, so they are excluded from that scan.
    """
    spark = keys_df.sparkSession
    target_df = read_table(spark, name)
    keys_df = hint_broadcast_or_shuffle_hash(keys_df)
    (partition_column,) = partition_columns(spark, name)
    if partition_column in keys_df.columns:
        target_df = target_df.where(
            build_partition_filter(
                partition_column, collect_partition_values(keys_df, partition_column)
            )
        )
    rows = target_df.limit(0) if rows is None else rows
    insert_partitions = collect_partition_values(rows, partition_column)
    deleted_df = join_lookup(
        target_df.where(~build_partition_filter(partition_column, insert_partitions)),
        keys_df,
        keys_df.columns,
        "left_semi",
    )
    if affected_partitions := insert_partitions + collect_partition_values(
        deleted_df, partition_column
    ):
        retained_df = join_lookup(
            target_df.where(
                build_partition_filter(partition_column, affected_partitions)
            ),
            keys_df,
            keys_df.columns,
            "left_anti",
        )
        overwrite_partitions(
            rebalance_for_write(
                retained_df.unionByName(rows, allowMissingColumns=True),
                [partition_column],
            ),
            name,
            affected_partitions,
        )
    log.info("rewrote %d partitions of %s", len(affected_partitions), name)
