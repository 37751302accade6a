"""Queries that run a single pipeline step in isolation, to inspect its output or measure its performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from policymill.operators import cleaning, frames
from policymill.operators.audit import build_change_log
from policymill.operators.conform import find_invalid_rows
from policymill.operators.lineage import with_lineage
from policymill.operators.star import CLEAN_NAMES
from policymill.plans.dataset import RUN_TIME, clean_rows, facts, load, register
from policymill.profiles import AUDITED_PROFILE, NUMBER_TYPES, WAREHOUSE_PROFILE
from policymill.schema import (
    DATE_COLUMNS,
    FACT_SCHEMA,
    KEY,
    PII_COLUMNS,
    PLATE,
    LAST_RENEWAL,
    CONTRACT_START,
)
from policymill.sources.scratch import Workspace, materialize
from policymill.sources.tables import (
    append_rows,
    create_table,
    read_table,
    replace_table,
)


def _load_numeric_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return cleaning.read_numbers(
        load(spark, data_dir, "policies_raw").select(KEY, *columns), NUMBER_TYPES
    )


def _load_free_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "policies_pii").select(KEY, "Type_fuel", *PII_COLUMNS)


def _build_audit_trail(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    change_log_df = build_change_log(
        load(spark, data_dir, "policies_raw").select(KEY, column),
        RUN_TIME,
        context=[KEY],
    )
    return change_log_df.select(KEY, "rule", "old_value", "new_value", "age_years")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read policies_raw through the catalog, failing fast if the key column is missing."""
    return frames.require_columns(
        read_table(spark, register(Workspace(spark), data_dir, "policies_raw")), [KEY]
    )


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's policy rows to a table, then overwrite it with policies_pii, disallowing schema changes."""
    table = Workspace(spark).table("policies")
    policies_df = load(spark, data_dir, "policies_pii")
    replace_table(
        load(spark, data_dir, "policy_feed").select(*policies_df.columns), table
    )
    return replace_table(policies_df, table, allow_schema_change=False)


def filter_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of policies_pii where both the customer key and license plate are non-null."""
    return load(spark, data_dir, "policies_pii").where(
        frames.all_not_null([KEY, PLATE])
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each policy table."""
    return frames.union_all(
        load(spark, data_dir, table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in ("policies_raw", "policies_pii", "policies_typed", "policy_feed")
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null customer keys in policies_raw."""
    return frames.distinct_keys(load(spark, data_dir, "policies_raw"), KEY)


def distinct_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of customer keys in policies_raw, counting null as one key."""
    keys_df = frames.distinct_keys(
        load(spark, data_dir, "policies_raw"), KEY, keep_null=True
    )
    return keys_df.agg(F.count("*").alias("distinct_keys"))


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null tokens such as 'none' with null in the raw date columns."""
    return cleaning.tokens_to_null(
        load(spark, data_dir, "policies_raw").select(KEY, *DATE_COLUMNS), DATE_COLUMNS
    )


def standardize_dates_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize raw dates to yyyy-MM-dd strings using the audited profile's six date formats."""
    dates_df = load(spark, data_dir, "policies_raw").select(KEY, *DATE_COLUMNS)
    return cleaning.standardize_dates(dates_df, DATE_COLUMNS, AUDITED_PROFILE.spellings)


def temporal_to_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the date and timestamp columns of policies_typed as yyyy-MM-dd strings."""
    typed_df = load(spark, data_dir, "policies_typed")
    columns = frames.columns_of_type(typed_df, *cleaning.TEMPORAL_TYPES)
    return cleaning.dates_to_text(typed_df.select(KEY, *columns), columns)


def negative_to_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative monetary amounts with their absolute values."""
    return cleaning.negative_to_abs(
        _load_numeric_columns(spark, data_dir, WAREHOUSE_PROFILE.made_positive),
        WAREHOUSE_PROFILE.made_positive,
    )


def negative_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative counts and measurements with null."""
    return cleaning.negative_to_null(
        _load_numeric_columns(spark, data_dir, WAREHOUSE_PROFILE.never_negative),
        WAREHOUSE_PROFILE.never_negative,
    )


def zero_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zero with null in weight, length and seniority, where it is a sentinel for an unknown value."""
    return cleaning.zero_to_null(
        _load_numeric_columns(spark, data_dir, WAREHOUSE_PROFILE.zero_is_missing),
        WAREHOUSE_PROFILE.zero_is_missing,
    )


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace registration years before 1900 or after the run year with null."""
    years_df = _load_numeric_columns(spark, data_dir, WAREHOUSE_PROFILE.year_columns)
    return cleaning.out_of_range_to_null(
        years_df,
        WAREHOUSE_PROFILE.year_columns,
        *WAREHOUSE_PROFILE.year_bounds(RUN_TIME)
    )


def year_range_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-range or non-numeric registration years that the audited profile sets to null."""
    return _build_audit_trail(spark, data_dir, "Year_matriculation").drop(
        "new_value", "age_years"
    )


def birth_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace birth dates that imply an age under 16 or over 110 with null."""
    columns = WAREHOUSE_PROFILE.birth_columns
    raw_df = load(spark, data_dir, "policies_raw").select(KEY, *columns)
    parsed_df = cleaning.read_dates(raw_df, columns, WAREHOUSE_PROFILE.spellings)
    return cleaning.out_of_range_to_null(
        parsed_df, columns, *WAREHOUSE_PROFILE.birth_bounds(RUN_TIME)
    )


def birth_date_range_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audited profile's change log for birth dates, including the age where it is out of range."""
    return _build_audit_trail(spark, data_dir, "Date_birth")


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace space-only strings with null in the free-text columns of policies_pii."""
    text_df = _load_free_text_columns(spark, data_dir)
    return cleaning.blank_to_null(text_df, frames.columns_of_type(text_df, StringType))


def whitespace_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace whitespace-only strings (not just spaces) with null in the free-text columns of policies_pii."""
    text_df = _load_free_text_columns(spark, data_dir)
    return cleaning.blank_to_null(
        text_df, frames.columns_of_type(text_df, StringType), any_white_space=True
    )


def repair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric strings and apply the warehouse profile's sign and year rules."""
    raw_df = load(spark, data_dir, "policies_raw").select(KEY, *NUMBER_TYPES)
    return cleaning.repair_values(raw_df, WAREHOUSE_PROFILE, RUN_TIME)


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lineage columns for processing time, data version and last modification."""
    renewals_df = load(spark, data_dir, "policies_raw").select(KEY, LAST_RENEWAL)
    return with_lineage(
        cleaning.standardize_dates(
            renewals_df, [LAST_RENEWAL], WAREHOUSE_PROFILE.spellings
        ),
        RUN_TIME,
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the cleaned policies_pii to the fact table's column names and types, without writing it."""
    return facts(spark, data_dir, *FACT_SCHEMA.names)


def enforce_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned contracts of policies_pii into a table with NOT NULL keys, quarantining invalid rows.

    Returns the quarantined contracts, with one row per missing value.
    """
    workspace = Workspace(spark)
    required_schema = StructType([field for field in FACT_SCHEMA if not field.nullable])
    contracts_df = materialize(
        clean_rows(spark, data_dir, "policies_pii").select(KEY, PLATE, CONTRACT_START)
    )
    create_table(spark, workspace.table("contracts"), required_schema)
    append_rows(
        contracts_df.dropna().toDF(*required_schema.names), workspace.table("contracts")
    )
    rejected_df = replace_table(
        find_invalid_rows(contracts_df, required_schema, CLEAN_NAMES),
        workspace.table("rejected_contracts"),
    )
    return rejected_df.select(
        KEY, PLATE, CONTRACT_START, F.explode("faults.column_name").alias("column_name")
    )
