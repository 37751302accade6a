"""Build the star schema's dimension and fact rows from a clean table.

The dimensions hold distinct attribute combinations, so their keys are not unique: a customer who moved has two
rows. Join facts to `history.get_current_customers` or `history.build_vehicle_history` to avoid double counting.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from policymill.clock import to_utc
from policymill.functions.columns import column, first_matching_label
from policymill.operators.conform import (
    conform_to_schema,
    build_rejection_reasons,
    find_invalid_rows,
    is_valid_row,
)
from policymill.operators.frames import (
    all_not_null,
    columns_of_type,
    map_columns,
    require_columns,
    select_once,
)
from policymill.operators.joins import broadcast_if_small, join_lookup
from policymill.operators.lineage import with_load_timestamps
from policymill.schema import (
    DIM_CUSTOMER_SCHEMA,
    DIM_VEHICLE_SCHEMA,
    FACT_SCHEMA,
    KEY,
    MESSAGE_ORDER,
    PLATE,
    POLICY_YEAR_KEY,
    LAST_RENEWAL,
    CONTRACT_START,
)

# Maps star schema columns to their source columns in the clean table, where the names differ.
CLEAN_NAMES = {
    "customer_id": KEY,
    "vehicle_id": PLATE,
    "Cost_claims_current_year": "Cost_claims_year",
    "N_claims_current_year": "N_claims_year",
    "N_claims_total_history": "N_claims_history",
    "R_Claims_total_history": "R_Claims_history",
    "source_data_version": "Data_Version",
    "source_processing_timestamp": "Processing_Timestamp",
    "source_last_modified": "Last_Modified",
    "dw_data_version": "Data_Version",
}


def _alias_star_columns(clean: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the source columns aliased to the star schema `names`, skipping any missing from `clean`."""
    available_columns = set(clean.columns)
    source_names = {name: CLEAN_NAMES.get(name, name) for name in names}
    return [
        column(source).alias(name)
        for name, source in source_names.items()
        if source in available_columns
    ]


def _select_distinct_dimension_rows(
    clean: DataFrame, dim_schema: StructType, keep_keyless: bool
) -> DataFrame:
    """Select a dimension's key and attributes, deduplicating before any type casts."""
    key_columns = [CLEAN_NAMES[dim_schema.names[0]]]
    filtered_df = require_columns(clean, key_columns).where(
        F.lit(True) if keep_keyless else all_not_null(key_columns)
    )
    return select_once(
        filtered_df, *_alias_star_columns(clean, dim_schema.names)
    ).distinct()


def customer_rows(
    clean: DataFrame, run_time: datetime, keep_keyless: bool = False
) -> DataFrame:
    """Build the dim_customer rows. Rows with a null ID are dropped unless `keep_keyless` is set."""
    return conform_to_schema(
        with_load_timestamps(
            _select_distinct_dimension_rows(clean, DIM_CUSTOMER_SCHEMA, keep_keyless),
            run_time,
        ),
        DIM_CUSTOMER_SCHEMA,
    )


def select_distinct_vehicles(clean: DataFrame, keep_keyless: bool = False) -> DataFrame:
    """Select distinct plate and attribute combinations. Null plates are dropped unless `keep_keyless` is set."""
    return _select_distinct_dimension_rows(clean, DIM_VEHICLE_SCHEMA, keep_keyless)


def build_valid_vehicle_rows(vehicles_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build dim_vehicle from the valid rows of `select_distinct_vehicles`.

    Casting can introduce duplicates: Power values 90.2 and 90.7 produce two rows, both with Power 90.
    """
    valid_df = vehicles_df.where(
        is_valid_row(
            build_rejection_reasons(vehicles_df, DIM_VEHICLE_SCHEMA.toNullable())
        )
    )
    return conform_to_schema(
        with_load_timestamps(valid_df, run_time), DIM_VEHICLE_SCHEMA
    )


def rejected_vehicles(vehicles_df: DataFrame) -> DataFrame:
    """Return the rows of `select_distinct_vehicles` where a value overflows its type, with a `faults` column."""
    return find_invalid_rows(vehicles_df, DIM_VEHICLE_SCHEMA)


def vehicle_rows(
    clean: DataFrame, run_time: datetime, keep_keyless: bool = False
) -> DataFrame:
    """Build the dim_vehicle rows."""
    return build_valid_vehicle_rows(
        select_distinct_vehicles(clean, keep_keyless), run_time
    )


def build_fact_error_exprs(clean: DataFrame) -> dict[str, Column]:
    """Map each fact column that can fail validation to an expression over `clean` giving the reason, or null."""
    return build_rejection_reasons(clean, FACT_SCHEMA, CLEAN_NAMES)


def fact_rows(
    clean: DataFrame,
    run_time: datetime,
    columns: Sequence[str] = tuple(FACT_SCHEMA.names),
    carry: Sequence[str] = (),
    keep_keyless: bool = False,
) -> DataFrame:
    """Build one fact_policy_activity row per valid clean row, preserving duplicates.

    Args:
        columns: Fact columns to select. Selecting fewer skips cleaning the rest and returns the same rows.
        carry: Passthrough columns from `clean`, placed before the fact columns.
        keep_keyless: Also return rows whose only validation error is a null in a required column.
    """
    output_schema = StructType(
        [
            *(clean.schema[name] for name in carry),
            *(FACT_SCHEMA[name] for name in columns),
        ]
    )
    rejection_reasons = build_rejection_reasons(
        clean, FACT_SCHEMA.toNullable() if keep_keyless else FACT_SCHEMA, CLEAN_NAMES
    )
    valid_df = select_once(
        clean,
        *_alias_star_columns(clean, output_schema.names),
        where=is_valid_row(rejection_reasons),
    )
    return conform_to_schema(
        valid_df.withColumn("dw_fact_load_timestamp", F.lit(to_utc(run_time))),
        output_schema,
    )


def rejected_facts(clean: DataFrame) -> DataFrame:
    """Return the full rows rejected by `fact_rows`, with a `faults` column. Dates are strings, as in a clean table."""
    rejected_df = find_invalid_rows(clean, FACT_SCHEMA, CLEAN_NAMES)
    return map_columns(
        rejected_df,
        columns_of_type(rejected_df, DateType),
        lambda date_col: date_col.cast("string"),
    )


def _mark_superseded(rows: DataFrame, history_df: DataFrame | None) -> DataFrame:
    """Add a `_superseded` flag, true if a different message last changed the row's policy year.

    The policy year is looked up using the imputed ID and plate in `_whole`.
    """
    if history_df is None:
        return rows.withColumn("_superseded", F.lit(False))
    latest_message_expr = F.max_by("message_id", F.struct(*MESSAGE_ORDER)).alias(
        "_last"
    )
    latest_messages_df = history_df.groupBy(
        F.struct(*POLICY_YEAR_KEY).alias("_year")
    ).agg(latest_message_expr)
    message_id = F.col("message_id") if "message_id" in rows.columns else F.lit(None)
    latest_message_id = F.col("_last")
    joined_df = join_lookup(
        rows.withColumn(
            "_year", F.struct(f"_whole.{KEY}", f"_whole.{PLATE}", LAST_RENEWAL)
        ),
        latest_messages_df,
        ["_year"],
    )
    return joined_df.withColumn(
        "_superseded",
        latest_message_id.isNotNull() & ~latest_message_id.eqNullSafe(message_id),
    ).drop("_year", "_last")


def impute_rejected_keys(
    rejected_df: DataFrame, facts: DataFrame, history_df: DataFrame | None = None
) -> DataFrame:
    """Impute a rejected row's ID, plate or contract start when exactly one is null and `facts` has a unique match.

    `candidates` counts the distinct values of the missing column among facts that match on the other two. `outcome`
    is the first that applies: 'overflow' (a value doesn't fit its type), 'no_match', 'ambiguous', 'superseded'
    (another message in the feed's `history_df` replaced or withdrew the policy year) or 'recovered'.
    """
    key_columns = [KEY, PLATE, CONTRACT_START]
    input_df = rejected_df.drop("candidates", "outcome")
    fact_keys_df = facts.select(
        "customer_id", "vehicle_id", F.col(CONTRACT_START).cast("string")
    ).toDF(*key_columns)
    # Expand each contract key into three join keys, each with one column nulled, to match rows missing that column.
    partial_keys = [
        F.struct(
            *[
                F.when(F.lit(name != null_column), F.col(name)).alias(name)
                for name in key_columns
            ]
        )
        for null_column in key_columns
    ]
    candidates_df = fact_keys_df.select(
        F.struct(*key_columns).alias("whole"), F.inline(F.array(*partial_keys))
    )
    matches_df = (
        join_lookup(
            candidates_df,
            broadcast_if_small(input_df.select(*key_columns).distinct()),
            key_columns,
            "left_semi",
        )
        .groupBy(*key_columns)
        .agg(
            F.count_distinct("whole").alias("candidates"),
            F.min("whole").alias("_whole"),
        )
    )
    candidate_count = F.zeroifnull("candidates")
    outcome = first_matching_label(
        [
            (F.exists("faults", lambda error: error.reason != "missing"), "overflow"),
            (candidate_count == 0, "no_match"),
            (candidate_count > 1, "ambiguous"),
            (F.col("_superseded"), "superseded"),
        ]
    ).otherwise("recovered")
    imputed_keys = {
        name: F.when(outcome == "recovered", F.col("_whole")[name]).otherwise(
            F.col(name)
        )
        for name in key_columns
    }
    flagged_df = _mark_superseded(
        join_lookup(input_df, matches_df, key_columns), history_df
    )
    return flagged_df.withColumns(
        {**imputed_keys, "candidates": candidate_count, "outcome": outcome}
    ).drop("_whole", "_superseded")
