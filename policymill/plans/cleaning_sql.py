"""DuckDB reference SQL for the queries in `cleaning`."""

from policymill.plans import dataset_sql as sql
from policymill.plans.dataset_sql import (
    DATE_COLUMNS,
    DOUBLE_COLUMNS,
    INT_COLUMNS,
    NUMERIC_COLUMNS,
    POLICY_COLUMNS,
    map_columns,
    comma_join,
    null_unless,
    union_all,
)
from policymill.plans.deliveries_sql import READ_POLICY_CSV

CLEAN_WAREHOUSE = sql.CLEAN_PII

CLEAN_AUDITED = sql.audited_clean("policies_raw")

CLEAN_TYPED_POLICIES = sql.CLEAN_TYPED

CHANGE_LOG = f"SELECT *, {sql.RUN_TIME} AS logged_at, DATE '2025-06-01' AS run_date FROM ({sql.build_change_log('policies_raw')})"

AUDIT_NAMED_TABLE = f"""
    WITH raw AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM policies_pii) ON COLUMNS(*) INTO NAME column_name VALUE n),
    cleaned AS (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM ({sql.audited_clean("policies_pii", sql.PII_COLUMNS)}))
        ON COLUMNS(*) INTO NAME column_name VALUE n
    )
    SELECT column_name, raw.n AS raw_values, cleaned.n AS clean_values,
           count(*) FILTER (rule = 'date_standardized') AS rewritten_dates,
           count(*) FILTER (rule NOT IN ('date_standardized', 'birth_date_invalid')) AS logged_removals,
           raw_values - clean_values - logged_removals AS unlogged_removals
    FROM raw JOIN cleaned USING (column_name) LEFT JOIN ({sql.build_change_log("policies_pii")}) USING (column_name)
    GROUP BY column_name, raw.n, cleaned.n"""

RERUN_DAILY_CHANGE_LOG = union_all(
    f"""SELECT DATE '{run_date}' AS run_date, column_name, rule, count(*) AS entries
        FROM ({sql.build_change_log(table, run_date)}) GROUP BY ALL"""
    for run_date, table in [
        ("2025-05-31", "policies_pii"),
        ("2025-06-01", "policies_raw"),
    ]
)

STANDARDIZE_DATES = f"SELECT ID, {map_columns(DATE_COLUMNS, lambda name: sql.parse_date(name) + '::VARCHAR')} FROM policies_raw"

SAFE_CAST_NUMBERS = (
    f"SELECT ID, {map_columns(NUMERIC_COLUMNS, sql.number_of)} FROM policies_raw"
)


def _coerce_number(name: str) -> str:
    if name == "Length":
        return sql.parse_double(name)
    return (
        f"try_cast(trunc({name}) AS INTEGER)"
        if name in INT_COLUMNS
        else f"{name}::DOUBLE" if name in DOUBLE_COLUMNS else name
    )


COERCE_TYPED_NUMBERS = f"""
    SELECT ID, {map_columns(sql.TYPED_NUMERIC_COLUMNS, sql.audited_number)}
    FROM (SELECT ID, {map_columns(sql.TYPED_NUMERIC_COLUMNS, _coerce_number)} FROM policies_typed)"""


def _lookup_rule_setting(name: str, setting: str) -> str:
    return f"(SELECT {setting} FROM column_rules WHERE column_name = '{name}')"


def _parse_by_rule(name: str) -> str:
    return f"if({_lookup_rule_setting(name, 'whole_only')}, {sql.parse_integer(name)}::DOUBLE, {sql.finite(sql.parse_double(name))})"


def _apply_sign_rule(name: str) -> str:
    on_negative_expr = f"CASE {_lookup_rule_setting(name, 'on_negative')} WHEN 'abs' THEN -{name} WHEN 'null' THEN NULL ELSE {name} END"
    return f"if({name} < 0, {on_negative_expr}, {name})"


def _apply_range_rule(name: str) -> str:
    zero_is_missing, min_value, max_value = (
        _lookup_rule_setting(name, setting)
        for setting in ("zero_is_missing", "min_value", "max_value")
    )
    return null_unless(
        f"({name} = 0 AND {zero_is_missing} OR {name} < {min_value} OR {name} > {max_value}) IS NOT TRUE",
        name,
    )


APPLY_COLUMN_RULES = f"""
    WITH converted AS (SELECT ID, {map_columns(NUMERIC_COLUMNS, _parse_by_rule)} FROM policies_raw),
    signed AS (SELECT ID, {map_columns(NUMERIC_COLUMNS, _apply_sign_rule)} FROM converted)
    SELECT ID, {map_columns(NUMERIC_COLUMNS, _apply_range_rule)} FROM signed"""

DROP_REPEATED_ROWS = f"""
    SELECT {comma_join(POLICY_COLUMNS)}, count(*) AS copies, count(DISTINCT raw_row) AS raw_variants
    FROM ({sql.warehouse_clean("(SELECT *, policies_raw AS raw_row FROM policies_raw)")})
    GROUP BY ALL"""

CLEAN_TABLE_IN_PLACE = f"WITH cleaned AS MATERIALIZED ({sql.with_lineage(sql.CLEAN_RAW)})" + union_all(
    f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal,
               replace(replace(lower(typeof(any_value({name}))), 'varchar', 'string'), 'integer', 'int') AS data_type,
               count(*) AS total_rows, count({name}) AS filled_rows
        FROM cleaned"""
    for ordinal, name in enumerate(
        [*POLICY_COLUMNS, "Processing_Timestamp", "Data_Version", "Last_Modified"],
        start=1,
    )
)

CONSOLIDATE_POLICY_SOURCES = union_all(
    f"SELECT '{source_table}' AS source_table, {comma_join(POLICY_COLUMNS)} FROM ({clean_query})"
    for source_table, clean_query in {
        "policies_raw": sql.CLEAN_RAW,
        "policies_pii": sql.CLEAN_PII,
        "policies_typed": f"SELECT *, NULL::BIGINT AS Max_products FROM ({sql.CLEAN_TYPED})",
        "policy_csv_lines": sql.warehouse_clean(f"({READ_POLICY_CSV})"),
    }.items()
)
