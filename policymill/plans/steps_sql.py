"""DuckDB statements for the `steps` queries."""

from collections.abc import Callable

from policymill.plans import dataset_sql as sql
from policymill.plans.dataset_sql import (
    DATE_COLUMNS,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    map_columns,
    null_unless,
    union_all,
)


def _select_numeric_columns(columns: list[str], rule: Callable[[str], str]) -> str:
    return f"SELECT ID, {map_columns(columns, rule)} FROM (SELECT ID, {map_columns(columns, sql.number_of)} FROM policies_raw)"


TABLE_SCAN = "SELECT * FROM policies_raw"

TABLE_OVERWRITE = "SELECT * FROM policies_pii"

FILTER_KEY_NOT_NULL = (
    "SELECT * FROM policies_pii WHERE ID IS NOT NULL AND LicensePlateNumber IS NOT NULL"
)

ROW_COUNTS = union_all(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("policies_raw", "policies_pii", "policies_typed", "policy_feed")
)

DISTINCT_KEYS = "SELECT DISTINCT ID FROM policies_raw WHERE ID IS NOT NULL"

DISTINCT_KEY_COUNT = (
    "SELECT count(*) AS distinct_keys FROM (SELECT DISTINCT ID FROM policies_raw)"
)

NULL_TOKENS = f"SELECT ID, {map_columns(DATE_COLUMNS, lambda name: null_unless('NOT ' + sql.is_null_token(name), name))} FROM policies_raw"

STANDARDIZE_DATES_AUDITED = f"""
    SELECT ID, {map_columns(DATE_COLUMNS, lambda name: sql.audited_date(name) + "::VARCHAR")} FROM policies_raw"""

TEMPORAL_TO_ISO_DATE = f"""
    SELECT ID, {map_columns([*DATE_COLUMNS[:5], "Last_Modified"], lambda name: f"{name}::DATE::VARCHAR")} FROM policies_typed"""

NEGATIVE_TO_ABS = _select_numeric_columns(MONEY_COLUMNS, sql.warehouse_number)

NEGATIVE_TO_NULL = _select_numeric_columns(
    [
        name
        for name in NUMERIC_COLUMNS
        if name not in (*MONEY_COLUMNS, "Year_matriculation")
    ],
    sql.warehouse_number,
)

ZERO_TO_NULL = _select_numeric_columns(
    ["Weight", "Length", "Seniority"], lambda name: f"nullif({name}, 0)"
)

YEAR_RANGE = _select_numeric_columns(["Year_matriculation"], sql.warehouse_number)

YEAR_RANGE_AUDITED = f"""
    SELECT ID, rule, old_value FROM ({sql.build_change_log("policies_raw")}) WHERE column_name = 'Year_matriculation'"""

BIRTH_DATE_RANGE = f"SELECT ID, Date_birth::DATE AS Date_birth FROM ({sql.CLEAN_RAW})"

BIRTH_DATE_RANGE_AUDITED = f"""
    SELECT ID, rule, old_value, new_value, age_years
    FROM ({sql.build_change_log("policies_raw")}) WHERE column_name = 'Date_birth'"""

BLANK_TO_NULL = f"SELECT ID, {map_columns(['Type_fuel', *sql.PII_COLUMNS], sql.unless_spaces)} FROM policies_pii"

WHITESPACE_TO_NULL = f"SELECT ID, {map_columns(['Type_fuel', *sql.PII_COLUMNS], sql.unless_white_space)} FROM policies_pii"

REPAIR_VALUES = _select_numeric_columns(NUMERIC_COLUMNS, sql.warehouse_number)

STAMP_LINEAGE = sql.with_lineage(f"SELECT ID, Date_last_renewal FROM ({sql.CLEAN_RAW})")

CONFORM_SCHEMA = sql.FACTS

ENFORCE_NOT_NULL = f"""
    SELECT ID, LicensePlateNumber, Date_start_contract::DATE AS Date_start_contract, column_name
    FROM (
        SELECT *, unnest(['customer_id', 'vehicle_id', 'Date_start_contract']) AS column_name,
               unnest([ID IS NULL, LicensePlateNumber IS NULL, Date_start_contract IS NULL]) AS is_missing
        FROM ({sql.CLEAN_PII})
    )
    WHERE is_missing"""
