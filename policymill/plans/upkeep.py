"""Queries that run end-to-end maintenance jobs on a persisted warehouse and report on the resulting tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policymill.functions.numbers import money_total, total
from policymill.jobs import feed, star
from policymill.jobs.erasure import erase_expired
from policymill.operators.feed import clean_messages
from policymill.operators.frames import all_not_null, union_all
from policymill.operators.lineage import with_lineage
from policymill.operators.star import customer_rows, fact_rows, vehicle_rows
from policymill.plans.dataset import RUN_TIME, load, store_clean
from policymill.schema import KEY, PLATE, LAST_RENEWAL, CONTRACT_START
from policymill.sources.scratch import Workspace, materialize
from policymill.sources.tables import MissingValueError, append_rows, get_table_details


def _create_warehouse(
    spark: SparkSession, data_dir: str, table_format: str | None = None
) -> tuple[str, star.StarTables]:
    """Build the clean table and star schema from policies_pii in a new database, and return the table names."""
    workspace = Workspace(spark)
    clean_table = store_clean(workspace, data_dir)
    tables = star.StarTables.in_database(workspace.database)
    star.load_star(spark, clean_table, tables, RUN_TIME, table_format)
    return clean_table, tables


def _build_count_columns(**counts: int) -> list[Column]:
    return [F.lit(count).cast("bigint").alias(name) for name, count in counts.items()]


def maintain_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply policy_feed to the clean table and star schema in three monthly runs, and report metrics after each."""
    clean_table, tables = _create_warehouse(spark, data_dir)
    missing_key_table = f"{clean_table}_keyless_messages"

    def compute_run_metrics(
        run_number: int, messages: int = 0, stale_messages: int = 0
    ) -> DataFrame:
        count_columns = _build_count_columns(
            messages=messages,
            stale_messages=stale_messages,
            rejected_messages=(
                spark.table(missing_key_table).count() if run_number else 0
            ),
            clean_rows=spark.table(clean_table).count(),
            customer_rows=spark.table(tables.dim_customer).count(),
            vehicle_rows=spark.table(tables.dim_vehicle).count(),
        )
        agg_exprs = F.count("*").alias("fact_rows"), money_total("Premium").alias(
            "premium"
        )
        return materialize(
            spark.table(tables.fact_policy_activity).agg(
                F.lit(run_number).alias("run_no"), *count_columns, *agg_exprs
            )
        )

    month = F.col("received_at").cast("string").substr(1, 7)
    results = [compute_run_metrics(0)]
    for run_number, batch_filter in enumerate(
        [month < "2025-04", month == "2025-04", month > "2025-04"], start=1
    ):
        batch_df = load(spark, data_dir, "policy_feed").where(batch_filter)
        results.append(
            compute_run_metrics(
                run_number,
                **feed.maintain_warehouse(
                    batch_df, clean_table, tables, missing_key_table, RUN_TIME
                ).counts,
            )
        )
    return union_all(results)


def guard_star_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try appending the feed to each star schema table, first with and then without rows that violate NOT NULL."""
    _, tables = _create_warehouse(spark, data_dir)
    messages_df = (
        load(spark, data_dir, "policy_feed").where(~F.col("is_deleted")).distinct()
    )
    cleaned_df = materialize(
        with_lineage(clean_messages(messages_df, RUN_TIME), RUN_TIME)
    )
    results = []
    for name, build_rows in zip(
        star.STAR_KEYS, (customer_rows, vehicle_rows, fact_rows)
    ):
        table = getattr(tables, name)
        batch_df = materialize(build_rows(cleaned_df, RUN_TIME, keep_keyless=True))
        has_required_values = all_not_null(get_table_details(spark, table).required)
        for attempt, insert_df in enumerate(
            [batch_df, batch_df.where(has_required_values)], start=1
        ):
            try:
                append_rows(insert_df, table)
                accepted = True
            except MissingValueError:
                accepted = False
            results.append(
                insert_df.agg(
                    F.lit(name).alias("table_name"),
                    F.lit(attempt).alias("attempt"),
                    F.count("*").alias("offered_rows"),
                    F.count_if(~has_required_values).alias("null_rows"),
                    F.lit(accepted).alias("accepted"),
                    *_build_count_columns(rows_after=spark.table(table).count()),
                )
            )
    return union_all(results)


def recover_rejected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in quarantined facts from loaded rows of the same contract, and report each outcome."""
    workspace = Workspace(spark)
    tables = star.StarTables.in_database(workspace.database)
    star.load_fact(spark.table(store_clean(workspace, data_dir)), tables, RUN_TIME)
    return star.recover_facts(spark, tables, RUN_TIME).select(
        F.col(KEY).alias("customer_id"),
        F.col(PLATE).alias("vehicle_id"),
        *[F.col(name).cast("date") for name in (CONTRACT_START, LAST_RENEWAL)],
        "candidates",
        "outcome",
    )


def migrate_star_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema as ORC, convert it to Parquet, and report metrics for each table in both formats."""
    _, tables = _create_warehouse(spark, data_dir, "orc")
    amount_columns = {
        "dim_vehicle": F.col("Value_vehicle"),
        "fact_policy_activity": F.col("Premium"),
    }

    def compute_table_metrics(name: str, key: str) -> DataFrame:
        table = getattr(tables, name)
        df = spark.table(table)
        details = get_table_details(spark, table)
        key_metrics_df = df.groupBy(key).agg(
            F.count("*").alias("rows"),
            sum(F.count_if(F.isnull(column)) for column in df.columns).alias("nulls"),
            money_total(amount_columns.get(name, F.lit(0))).alias("amount"),
        )
        return key_metrics_df.agg(
            F.lit(name).alias("table_name"),
            F.lit(details.table_format).alias("table_format"),
            total("rows").alias("stored_rows"),
            F.count(key).alias("distinct_keys"),
            total("nulls").alias("null_cells"),
            *_build_count_columns(
                partition_count=(
                    spark.sql(f"SHOW PARTITIONS {table}").count()
                    if details.partition_by
                    else 0
                )
            ),
            money_total("amount").alias("amount"),
        )

    before_df = materialize(
        union_all(
            compute_table_metrics(*name_and_key)
            for name_and_key in star.STAR_KEYS.items()
        )
    )
    star.convert_star(spark, tables, "parquet")
    return union_all(
        [
            before_df,
            *(
                compute_table_metrics(*name_and_key)
                for name_and_key in star.STAR_KEYS.items()
            ),
        ]
    )


def erase_expired_customers(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 6, 1)
) -> DataFrame:
    """Erase customers whose last policy year ended before `cutoff`, and compare row and key counts per table."""
    clean_table, tables = _create_warehouse(spark, data_dir)
    table_specs = {
        name: (getattr(tables, name), key) for name, key in star.STAR_KEYS.items()
    }
    table_specs |= {
        "clean": (clean_table, KEY),
        "fact_rejects": (tables.rejected_facts, KEY),
    }

    def compute_table_counts(suffix: str) -> DataFrame:
        counts_by_table = {
            name: star.count_rows_and_keys(spark.table(table), key)
            for name, (table, key) in table_specs.items()
        }
        combined_df = union_all(
            counts_df.select(F.lit(name).alias("table_name"), "*")
            for name, counts_df in counts_by_table.items()
        )
        return combined_df.toDF("table_name", f"rows_{suffix}", f"keys_{suffix}")

    before_df = materialize(compute_table_counts("before"))
    erase_expired(spark, clean_table, tables, cutoff)
    comparison_df = before_df.join(compute_table_counts("after"), "table_name")
    return comparison_df.select(
        "table_name", "rows_before", "rows_after", "keys_before", "keys_after"
    )
