"""Erase customers whose retention period has expired from all tables and their backups."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymill.jobs.outcome import JobResult, finish_job
from policymill.jobs.star import StarTables
from policymill.operators import star
from policymill.operators.frames import union_all
from policymill.operators.joins import broadcast_if_small, join_lookup
from policymill.operators.partitioning import rebalance_for_write
from policymill.schema import KEY, PLATE, VEHICLE_ATTRIBUTES
from policymill.session import cached, run_concurrently
from policymill.sources.scratch import stage
from policymill.sources.tables import (
    partition_columns,
    read_table,
    replace_rows_by_key,
    list_auxiliary_tables,
    swap_table,
)

_VEHICLE_COLUMNS = ["vehicle_id", *VEHICLE_ATTRIBUTES, "dw_data_version"]


def _versions(spark: SparkSession, table: str) -> list[str]:
    return [table, *list_auxiliary_tables(spark, table, "before")]


def _find_expired_ids(spark: SparkSession, clean_table: str, cutoff: date) -> DataFrame:
    """Return expired customer IDs based on the current table, falling back to backups for IDs found only there."""
    has_ended = (F.col("Date_next_renewal").cast("date") < cutoff).eqNullSafe(True)
    expiry_flags_df = union_all(
        read_table(spark, version).select(
            KEY, has_ended.alias("now" if version == clean_table else "earlier")
        )
        for version in _versions(spark, clean_table)
    )
    is_expired = F.coalesce(
        *[F.bool_and(name) for name in expiry_flags_df.columns[1:]]
    ).alias("expired")
    return broadcast_if_small(
        expiry_flags_df.dropna(subset=KEY)
        .groupBy(KEY)
        .agg(is_expired)
        .where("expired")
        .select(KEY)
    )


def _erase_keys(
    table: str, keys: DataFrame, replacements: DataFrame | None = None
) -> None:
    """Delete rows matching `keys` from a table and its auxiliary tables. Only the main table receives `replacements`."""
    spark = keys.sparkSession

    def delete_matching_rows(table_name: str) -> None:
        stored_df = read_table(spark, table_name)
        # The fact table's change history uses the clean table's column names.
        aligned_keys_df = (
            keys if keys.columns[0] in stored_df.columns else keys.toDF(KEY)
        )
        if partition_columns(spark, table_name):
            replace_rows_by_key(table_name, aligned_keys_df)
        elif not join_lookup(
            stored_df, aligned_keys_df, aligned_keys_df.columns, "left_semi"
        ).isEmpty():
            retained_df = join_lookup(
                stored_df, aligned_keys_df, aligned_keys_df.columns, "left_anti"
            )
            if table_name == table:
                swap_table(
                    rebalance_for_write(
                        retained_df
                        if replacements is None
                        else retained_df.unionByName(replacements)
                    ),
                    table_name,
                )
            else:
                stage(rebalance_for_write(retained_df)).write.insertInto(
                    table_name, overwrite=True
                )

    delete_matching_rows(table)
    for table_name in list_auxiliary_tables(spark, table):
        delete_matching_rows(table_name)


def _erase_vehicles(clean_table: str, tables: StarTables, expired: DataFrame) -> None:
    """Delete vehicle rows for expired customers' plates, except rows also derived from retained customers."""
    spark = expired.sparkSession
    owners_df = union_all(
        read_table(spark, version).select(KEY, PLATE)
        for version in _versions(spark, clean_table)
    )
    with cached(
        join_lookup(owners_df, expired, [KEY], "left_semi").select(PLATE).distinct()
    ) as plates_df:
        retained_df = join_lookup(
            join_lookup(spark.table(clean_table), plates_df, [PLATE], "left_semi"),
            expired,
            [KEY],
            "left_anti",
        )
        shared_vehicles_df = star.select_distinct_vehicles(retained_df)
        dimension_df = read_table(spark, tables.dim_vehicle)
        rejected_df = read_table(spark, tables.rejected_vehicles)
        lineage_df = join_lookup(
            dimension_df, plates_df.toDF("vehicle_id"), ["vehicle_id"], "left_semi"
        ).dropDuplicates(_VEHICLE_COLUMNS)
        replacements_df = join_lookup(
            star.build_valid_vehicle_rows(shared_vehicles_df, datetime.now()).select(
                *_VEHICLE_COLUMNS
            ),
            lineage_df,
            _VEHICLE_COLUMNS,
            "inner",
        )
        _erase_keys(tables.dim_vehicle, plates_df.toDF("vehicle_id"), replacements_df)
        _erase_keys(
            tables.rejected_vehicles,
            plates_df.toDF("vehicle_id"),
            join_lookup(rejected_df, shared_vehicles_df, _VEHICLE_COLUMNS, "left_semi"),
        )


def erase_expired(
    spark: SparkSession,
    clean_table: str,
    tables: StarTables,
    cutoff: date,
    other_tables: Sequence[str] = (),
) -> JobResult:
    """Erase customers whose policy years all ended before `cutoff`. Reports `erased_customers`.

    Customers with an unknown end date and rows without an ID are retained. Afterwards, the star schema and its reject
    tables match a full load of the remaining clean rows. Only tables and partitions containing an expired customer or
    their plate are rewritten. The clean table is processed last, so a retry after a failure finds the same customers.
    `other_tables` lists additional tables with an ID column, such as the feed's keyless messages.
    """
    expired = _find_expired_ids(spark, clean_table, cutoff)
    if expired_count := expired.count():
        run_concurrently(
            spark,
            partial(_erase_keys, tables.dim_customer, expired.toDF("customer_id")),
            partial(
                _erase_keys, tables.fact_policy_activity, expired.toDF("customer_id")
            ),
            partial(_erase_vehicles, clean_table, tables, expired),
            *[
                partial(_erase_keys, table, expired)
                for table in (tables.rejected_facts, *other_tables)
            ],
        )
        _erase_keys(clean_table, expired)
    return finish_job(
        clean_table, spark.table(clean_table), erased_customers=expired_count
    )
