"""DuckDB statements for the `star` queries whose results contain no generated license plates or file counts."""

from policymill.plans import dataset_sql as sql
from policymill.plans.dataset_sql import (
    CLEAN_PII,
    FACTS,
    map_columns,
    comma_join,
    money_sum,
    union_all,
)
from policymill.plans.history_sql import (
    CUSTOMER_SELECT_LIST,
    CUSTOMER_ATTRIBUTES,
    UPSERT_POLICY_FEED,
    VEHICLE_ATTRIBUTES,
)

_AUDIT_COLUMN_EXPRS = f"""
    {sql.RUN_TIME} AS dw_created_timestamp, {sql.RUN_TIME} AS dw_updated_timestamp, {sql.DATA_VERSION} AS dw_data_version"""

_VEHICLE_NUMERIC_CASTS = {
    "Value_vehicle": sql.to_decimal("Value_vehicle"),
    "Power": "try_cast(trunc(Power) AS SMALLINT)",
    "Weight": "try_cast(trunc(Weight) AS INTEGER)",
    "Length": sql.to_decimal("Length", "DECIMAL(4, 2)"),
    "N_doors": "try_cast(N_doors AS SMALLINT)",
}


def _select_distinct_vehicles(cleaned_sql: str) -> str:
    return f"""
        SELECT DISTINCT LicensePlateNumber AS vehicle_id, {comma_join(VEHICLE_ATTRIBUTES)}
        FROM ({cleaned_sql}) WHERE LicensePlateNumber IS NOT NULL"""


def select_dim_vehicle(cleaned_sql: str) -> str:
    """Return SQL that builds the vehicle dimension from cleaned rows."""
    return f"""
        SELECT * REPLACE ({map_columns(_VEHICLE_NUMERIC_CASTS, _VEHICLE_NUMERIC_CASTS.get)}), {_AUDIT_COLUMN_EXPRS}
        FROM ({_select_distinct_vehicles(cleaned_sql)})
        WHERE {" AND ".join(sql.is_safe_cast(*conversion) for conversion in _VEHICLE_NUMERIC_CASTS.items())}"""


def with_placeholder_plates(cleaned_sql: str) -> str:
    """Return SQL that uses each ID as a placeholder license plate, for results that don't depend on plate values."""
    return f"SELECT *, ID::VARCHAR AS LicensePlateNumber FROM ({cleaned_sql})"


LOAD_DIM_CUSTOMER = f"SELECT DISTINCT {CUSTOMER_SELECT_LIST}, {_AUDIT_COLUMN_EXPRS} FROM ({CLEAN_PII}) WHERE ID IS NOT NULL"

LOAD_DIM_VEHICLE = select_dim_vehicle(CLEAN_PII)

LOAD_FACT_POLICY_ACTIVITY = FACTS

LOAD_STAR_SCHEMA = union_all(
    f"""SELECT '{table_name}' AS table_name, (SELECT count(*) FROM policies_pii) AS source_rows, count(*) AS loaded_rows,
               (SELECT count(*) FROM ({input_sql})) - count(*) AS rejected_rows, count(DISTINCT {key}) AS distinct_keys
        FROM ({loaded_sql})"""
    for table_name, key, input_sql, loaded_sql in [
        ("dim_customer", "customer_id", LOAD_DIM_CUSTOMER, LOAD_DIM_CUSTOMER),
        (
            "dim_vehicle",
            "vehicle_id",
            _select_distinct_vehicles(CLEAN_PII),
            LOAD_DIM_VEHICLE,
        ),
        ("fact_policy_activity", "customer_id", "FROM policies_pii", FACTS),
    ]
)

ENRICHED_AND_CLEAN = with_placeholder_plates(sql.with_lineage(sql.CLEAN_RAW))

RESUME_WAREHOUSE_REBUILD = union_all(
    f"""SELECT '{stage}' AS stage, {run_number} AS built_in_run,
               count(*) AS stored_rows, count(DISTINCT {key}) AS distinct_keys
        FROM ({stage_sql})"""
    for stage, run_number, key, stage_sql in [
        ("enriched", 1, "ID", "FROM policies_raw"),
        ("clean", 1, "ID", "FROM policies_raw"),
        (
            "dim_customer",
            2,
            "ID",
            f"SELECT DISTINCT ID, Date_birth, Date_driving_licence, Area FROM ({sql.CLEAN_RAW}) WHERE ID IS NOT NULL",
        ),
        ("dim_vehicle", 2, "vehicle_id", select_dim_vehicle(ENRICHED_AND_CLEAN)),
        (
            "fact_policy_activity",
            2,
            "customer_id",
            sql.select_facts(ENRICHED_AND_CLEAN),
        ),
    ]
)

_REQUIRED_FACT_COLUMNS = {
    "customer_id": "ID",
    "vehicle_id": "LicensePlateNumber",
    "Date_start_contract": "Date_start_contract",
}
_FACT_VALIDATION_RULES = [
    (name, "missing", "NULL", f"{source} IS NULL")
    for name, source in _REQUIRED_FACT_COLUMNS.items()
] + [
    (name, "overflow", source, f"NOT {sql.is_safe_cast(source, cast_expr)}")
    for name, (source, cast_expr) in sql.FACT_NUMERIC_CASTS.items()
]

QUARANTINE_FACT_ROWS = f"WITH cleaned AS MATERIALIZED ({CLEAN_PII})" + union_all(
    f"""SELECT ID, LicensePlateNumber, Date_start_contract, Date_last_renewal,
               '{name}' AS column_name, '{reason}' AS reason, {value}::DOUBLE AS bad_value
        FROM cleaned WHERE {condition}"""
    for name, reason, value, condition in _FACT_VALIDATION_RULES
)


def _compare_partition_totals(before_sql: str, after_sql: str) -> str:
    return f"""
        SELECT Date_start_contract, count(*) FILTER (NOT later) AS rows_before, count(*) FILTER (later) AS rows_after,
               {money_sum("if(later, 0, Premium)")} AS premium_before,
               {money_sum("if(later, Premium, 0)")} AS premium_after
        FROM (SELECT *, false AS later FROM ({before_sql}) UNION ALL SELECT *, true FROM ({after_sql}))
        GROUP BY ALL"""


_APPENDED_FACTS = sql.select_facts(
    with_placeholder_plates(
        f"SELECT *, NULL::BIGINT AS Max_products FROM ({sql.CLEAN_TYPED})"
    )
)

APPEND_FACT_ROWS = f"SELECT * EXCLUDE (premium_before) FROM ({_compare_partition_totals(FACTS, union_all([FACTS, _APPENDED_FACTS]))})"

REFRESH_FACT_PARTITIONS = _compare_partition_totals(
    FACTS, sql.select_facts(UPSERT_POLICY_FEED)
)

READ_FACT_START_RANGE = f"""
    SELECT Date_start_contract, count(*) AS policy_rows, count(DISTINCT customer_id) AS customers,
           {money_sum("Premium")} AS premium, {money_sum("Cost_claims_current_year")} AS claim_cost
    FROM ({FACTS}) WHERE year(Date_start_contract) = 2022 GROUP BY ALL"""


def _select_key_conflicts(
    table_name: str, key: str, attributes: list[str], dimension_sql: str
) -> str:
    conflict_exprs = comma_join(
        f"if(count(DISTINCT [{column}]) > 1, '{column}', NULL)"
        for column in sorted(attributes)
    )
    return f"""
        SELECT '{table_name}' AS table_name, {key}, count(*) AS dim_rows, concat_ws(',', {conflict_exprs}) AS differing_columns
        FROM ({dimension_sql}) GROUP BY {key} HAVING dim_rows > 1"""


DIMENSION_KEY_CONFLICTS = f"""
    SELECT table_name, customer_id, vehicle_id, dim_rows, differing_columns
    FROM (
        {_select_key_conflicts("dim_customer", "customer_id", CUSTOMER_ATTRIBUTES, LOAD_DIM_CUSTOMER)}
        UNION ALL BY NAME
        {_select_key_conflicts("dim_vehicle", "vehicle_id", VEHICLE_ATTRIBUTES, LOAD_DIM_VEHICLE)}
    )"""

STAR_INTEGRITY_CHECK = f"WITH facts AS MATERIALIZED ({FACTS})" + union_all(
    f"""WITH dimension AS MATERIALIZED ({dimension_sql})
        SELECT '{table_name}' AS table_name, count(*) AS fact_rows, count(*) FILTER (matches = 0) AS orphan_rows,
               count(*) FILTER (matches > 1) AS multiplied_rows, coalesce(sum(matches), 0)::BIGINT AS joined_rows,
               (SELECT count(DISTINCT {key}) FROM dimension ANTI JOIN facts USING ({key})) AS unused_keys,
               {money_sum("Premium")} AS premium, coalesce(sum(Premium * matches), 0)::DECIMAL(38, 2) AS joined_premium
        FROM (SELECT Premium, (SELECT count(*) FROM dimension d WHERE d.{key} = facts.{key}) AS matches FROM facts)"""
    for table_name, key, dimension_sql in [
        ("dim_customer", "customer_id", LOAD_DIM_CUSTOMER),
        ("dim_vehicle", "vehicle_id", LOAD_DIM_VEHICLE),
    ]
)

_POLICIES_WITH_AMOUNT = (
    f"(SELECT *, {sql.finite(sql.parse_double('Premium'))} AS amount FROM policies_pii)"
)

RECONCILE_PREMIUMS = f"""
    WITH followed AS (
        SELECT *, CASE
            WHEN NOT ({sql.VALID_FACT_CONDITION}) THEN 'set_aside'
            WHEN amount IS NULL THEN 'no_amount'
            ELSE if(amount < 0, 'made_positive', 'kept')
        END AS outcome
        FROM ({sql.warehouse_clean(_POLICIES_WITH_AMOUNT, sql.PII_COLUMNS)})
    )
    SELECT year(Date_last_renewal::DATE)::INTEGER AS renewal_year, outcome, count(*) AS policy_rows,
           coalesce(sum(amount), 0) AS raw_premium,
           {money_sum(sql.null_unless("outcome <> 'set_aside'", sql.to_decimal("Premium")))} AS loaded_premium
    FROM followed GROUP BY ALL"""
