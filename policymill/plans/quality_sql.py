"""DuckDB SQL equivalents of the `quality` queries, excluding those that use sampling or approximation."""

from policymill.plans import dataset_sql as sql
from policymill.plans.dataset_sql import (
    CLEAN_RAW,
    DATE_COLUMNS,
    NUMERIC_COLUMNS,
    POLICY_COLUMNS,
    parse_date,
    comma_join,
    union_all,
)
from policymill.plans.deliveries_sql import READ_POLICY_CSV

_RAW_CHANGE_LOG = sql.build_change_log("policies_raw")
_TEXT_COLUMNS = [*DATE_COLUMNS, *NUMERIC_COLUMNS, "Type_fuel"]
_NUMBERED_ROWS_CTE = "numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM policies_raw)"

CHANGE_LOG_SUMMARY = f"""
    SELECT column_name, rule, count(*) AS entries, count(DISTINCT ID) AS customers,
           count(DISTINCT old_value) AS distinct_values, count(*) / (SELECT count(*) FROM policies_raw) AS row_share
    FROM ({_RAW_CHANGE_LOG}) GROUP BY column_name, rule"""

_REMOVED_CELLS = union_all(
    f"""SELECT row_no, '{name}' AS column_name, numbered.{name} AS old_value FROM numbered JOIN audited USING (row_no)
        WHERE numbered.{name} IS NOT NULL AND audited.{name} IS NULL"""
    for name in _TEXT_COLUMNS
)

UNLOGGED_CHANGES = f"""
    WITH {_NUMBERED_ROWS_CTE}, audited AS MATERIALIZED ({sql.audited_clean("numbered")})
    SELECT column_name, old_value,
           if(column_name LIKE 'Date%', 'null_token', if(column_name = 'Type_fuel', 'blank', 'nan'))
               AS cause,
           count(*) AS cells
    FROM ({_REMOVED_CELLS}) ANTI JOIN ({sql.build_change_log("numbered", context="row_no")}) USING (row_no, column_name)
    GROUP BY ALL"""

MOST_REPAIRED_CUSTOMERS = f"""
    WITH losses AS (
        SELECT ID, column_name, count(*) AS removed FROM ({_RAW_CHANGE_LOG})
        WHERE ID IS NOT NULL AND rule NOT IN ('date_standardized', 'birth_date_invalid') GROUP BY ALL
    )
    SELECT ID, (row_number() OVER (ORDER BY sum(removed) DESC, ID))::INTEGER AS place,
           sum(removed)::BIGINT AS removed_values,
           (SELECT count(*) FROM policies_raw WHERE policies_raw.ID = losses.ID) AS policy_rows,
           first(column_name ORDER BY removed DESC, column_name) AS worst_column
    FROM losses GROUP BY ID QUALIFY place <= 100"""

FREQUENT_BAD_VALUES = f"""
    SELECT column_name, old_value, count(*) AS estimated_cells, (sum(count(*)) OVER ())::BIGINT AS total_bad_cells
    FROM ({_RAW_CHANGE_LOG}) WHERE rule IN ('date_unparsable', 'numeric_invalid', 'year_invalid')
    GROUP BY column_name, old_value QUALIFY estimated_cells * 1000 >= total_bad_cells"""

_TYPED_COLUMNS = [name for name in POLICY_COLUMNS if name != "Max_products"]
_TYPED_COLUMNS += ["Last_Modified", "updated_by", "QUOTE_DATE", "Notes"]
_TYPED_CELLS = union_all(
    f"SELECT '{name}' AS column_name, typeof({name}) AS type, {name}::VARCHAR AS text FROM policies_typed"
    for name in _TYPED_COLUMNS
)

DISCOVER_DATE_COLUMNS = f"""
    SELECT column_name,
           regexp_matches(column_name, 'Date|DATE|date') OR type = 'DATE' OR type LIKE 'TIMESTAMP%' AS by_warehouse,
           column_name LIKE '%Date%' AS by_audited,
           count(text) AS filled_values, count({parse_date("text")}) AS date_values,
           if(by_warehouse, filled_values - date_values, 0) AS lost_values
    FROM ({_TYPED_CELLS}) GROUP BY column_name, type"""

COMPARE_CLEANING_PROFILES = f"""
    WITH {_NUMBERED_ROWS_CTE},
    warehouse AS MATERIALIZED ({sql.warehouse_clean("numbered")}),
    audited AS MATERIALIZED ({sql.audited_clean("numbered")})
""" + union_all(
    f"""SELECT '{name}' AS column_name,
               count(*) FILTER (w.{name} IS NOT NULL AND a.{name} IS NOT NULL) AS both_filled,
               count(*) FILTER (w.{name} IS NOT NULL AND a.{name} IS NULL) AS only_warehouse,
               count(*) FILTER (w.{name} IS NULL AND a.{name} IS NOT NULL) AS only_audited,
               count(*) FILTER (w.{name} IS NULL AND a.{name} IS NULL) AS both_null
        FROM warehouse w JOIN audited a USING (row_no)""" for name in _TEXT_COLUMNS
)


def _profile_column(name: str) -> str:
    numeric_expr = (
        sql.finite(f"{name}::DOUBLE")
        if name in (*NUMERIC_COLUMNS, "R_Claims_history")
        else "NULL::DOUBLE"
    )
    return f"""
        SELECT '{name}' AS column_name, count(*) AS total_rows,
               (SELECT count(*) - count({name}) FROM policies_raw) AS raw_nulls,
               count(*) - count({name}) AS clean_nulls,
               count(DISTINCT {name}) AS distinct_values,
               min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, avg({numeric_expr}) AS mean_value
        FROM cleaned"""


COLUMN_QUALITY_PROFILE = f"WITH cleaned AS MATERIALIZED ({CLEAN_RAW}) {union_all(map(_profile_column, POLICY_COLUMNS))}"

_DATE_CELLS = f"SELECT *, unnest({DATE_COLUMNS}) AS column_name, unnest([{comma_join(DATE_COLUMNS)}]) AS text"
_DATE_FORMAT_CASES = " ".join(
    f"WHEN {parse_date('text', [fmt])} IS NOT NULL THEN '{fmt}'"
    for fmt in sql.ALL_DATE_FORMATS
)

DATE_FORMAT_CENSUS = f"""
    SELECT column_name,
           CASE WHEN text IS NULL THEN 'null' WHEN {sql.is_null_token("text")} THEN 'token'
                {_DATE_FORMAT_CASES} ELSE 'unmatched' END
               AS spelling,
           count(*) AS cells, min({parse_date("text")}) AS earliest, max({parse_date("text")}) AS latest
    FROM ({_DATE_CELLS} FROM policies_raw) GROUP BY ALL"""

_DAY_MONTH_SWAP_CTES = f"""
    WITH {_NUMBERED_ROWS_CTE},
    readings AS (
        SELECT row_no, ID, column_name, text AS raw_value, {parse_date("text", ["D/M/Y", "D-M-Y"])} AS stored_date,
               {parse_date("text", ["M/D/Y", "M-D-Y"])} AS suggested_date
        FROM ({_DATE_CELLS} FROM numbered)
    ),
    decided AS (
        SELECT *, stored_date <> suggested_date
            AND bool_or(stored_date IS NULL AND suggested_date IS NOT NULL) OVER same_row
            AND NOT bool_or(stored_date IS NOT NULL AND suggested_date IS NULL) OVER same_row AS is_swapped
        FROM readings WINDOW same_row AS (PARTITION BY row_no)
    )"""

SUSPECT_DAY_MONTH_SWAPS = f"{_DAY_MONTH_SWAP_CTES} SELECT * EXCLUDE (row_no, is_swapped) FROM decided WHERE is_swapped"

REPAIR_DAY_MONTH_SWAPS = f"""{_DAY_MONTH_SWAP_CTES}
    SELECT ID, {sql.map_columns(DATE_COLUMNS, lambda name: f"(max(day) FILTER (column_name = '{name}'))::VARCHAR")},
           (count(*) FILTER (is_swapped))::INTEGER AS swapped_cells
    FROM (SELECT *, if(is_swapped, suggested_date, {parse_date("raw_value")}) AS day FROM decided)
    GROUP BY row_no, ID"""

_DIFFERING_COLUMN_EXPRS = comma_join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in sorted(POLICY_COLUMNS + sql.PII_COLUMNS)
)
_KEYED_PII = f"""
    SELECT * REPLACE (Date_start_contract::DATE AS Date_start_contract, Date_last_renewal::DATE AS Date_last_renewal)
    FROM ({sql.CLEAN_PII}) WHERE ID IS NOT NULL AND LicensePlateNumber IS NOT NULL AND Date_last_renewal IS NOT NULL"""

CONFLICTING_POLICY_YEARS = f"""
    SELECT {sql.POLICY_YEAR_KEY}, count(*) AS policy_rows, concat_ws(',', {_DIFFERING_COLUMN_EXPRS}) AS differing_columns
    FROM ({_KEYED_PII}) GROUP BY ALL HAVING differing_columns <> ''"""

MISSING_POLICY_YEARS = f"""
    WITH renewals AS MATERIALIZED (
        SELECT DISTINCT {sql.POLICY_YEAR_KEY}, Date_last_renewal BETWEEN '1901-01-01' AND '2026-12-31' AS is_real
        FROM ({_KEYED_PII})
    )
    SELECT ID, LicensePlateNumber, 'hole' AS finding, max(earlier.Date_last_renewal) AS renewal_before,
           later.Date_last_renewal AS renewal_after,
           round((renewal_after - renewal_before) / 365.25)::INTEGER - 1 AS missing_years
    FROM renewals earlier JOIN renewals later USING (ID, LicensePlateNumber, is_real)
    WHERE is_real AND earlier.Date_last_renewal < later.Date_last_renewal
    GROUP BY ID, LicensePlateNumber, renewal_after HAVING missing_years > 0
    UNION ALL
    SELECT ID, LicensePlateNumber, 'placeholder_date', NULL, Date_last_renewal, NULL FROM renewals WHERE NOT is_real"""

DELIVERY_QUALITY_DRIFT = f"""
    WITH delivered AS MATERIALIZED ({READ_POLICY_CSV}),
    sizes AS (SELECT file_id, count(*) AS records, sum(count(*)) OVER () AS everything FROM delivered GROUP BY file_id),
    rates AS (
        SELECT file_id, column_name, records, count(*) AS removed_values, count(*) / records AS loss_rate,
               sum(count(*)) OVER (PARTITION BY column_name) AS lost, everything
        FROM ({sql.build_change_log("delivered", context="file_id")}) JOIN sizes USING (file_id)
        WHERE rule NOT IN ('date_standardized', 'birth_date_invalid')
        GROUP BY file_id, column_name, records, everything
    )
    SELECT * EXCLUDE (lost, everything), (lost - removed_values) / nullif(everything - records, 0) AS others_rate,
           (loss_rate - others_rate) * sqrt(records * (everything - records) * everything::DOUBLE)
               / nullif(sqrt(lost * (everything - lost)), 0) AS excess
    FROM rates"""

CROSS_FIELD_VIOLATIONS = f"WITH cleaned AS MATERIALIZED ({CLEAN_RAW})" + union_all(
    f"""SELECT ID, Date_start_contract::DATE AS Date_start_contract, Date_last_renewal::DATE AS Date_last_renewal,
               '{check_name}' AS check_name
        FROM cleaned WHERE {condition}"""
    for check_name, condition in {
        "renewal_before_start": "Date_last_renewal < Date_start_contract",
        "next_not_after_last": "Date_next_renewal <= Date_last_renewal",
        "licence_before_birth": "Date_driving_licence < Date_birth",
        "lapse_date_without_lapse": "Date_lapse IS NOT NULL AND Lapse = 0",
        "cost_without_claim": "Cost_claims_year > 0 AND NOT isnan(Cost_claims_year) AND N_claims_year = 0",
        "in_force_above_max": "Policies_in_force > Max_policies",
    }.items()
)

PREMIUM_OUTLIERS = f"""
    WITH ranked AS (
        SELECT ID, Date_last_renewal::DATE AS Date_last_renewal, Type_risk, Premium,
               row_number() OVER (peers ORDER BY Premium) = ceil(count(*) OVER peers / 2) AS is_median
        FROM ({CLEAN_RAW}) WHERE isfinite(Premium)
        WINDOW peers AS (PARTITION BY Type_risk, year(Date_last_renewal::DATE))
    )
    SELECT * EXCLUDE (is_median),
           max(if(is_median, Premium, NULL)) OVER (PARTITION BY Type_risk, year(Date_last_renewal)) AS median_premium,
           if(Premium > median_premium, 'high', 'low') AS direction
    FROM ranked QUALIFY Premium > 4 * median_premium OR Premium < median_premium / 4"""
