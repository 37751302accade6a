"""Helpers for building the DuckDB reference SQL that the tests compare the Spark queries against.

The rules are deliberately reimplemented with different logic and without importing the library's settings, so that
a bug in either implementation shows up as a mismatch.
"""

import re
from collections.abc import Callable, Iterable

RUN_TIME = "TIMESTAMP '2025-06-01 12:00:00'"
DATA_VERSION = "'2025-06-01-v1-DQ-Spark-NoMask'"

DATE_COLUMNS = "Date_start_contract Date_last_renewal Date_next_renewal Date_birth Date_driving_licence Date_lapse".split()
MONEY_COLUMNS = ["Premium", "Cost_claims_year", "Value_vehicle"]
DOUBLE_COLUMNS = [*MONEY_COLUMNS, "Power", "Weight", "Length"]
INT_COLUMNS = ["Cylinder_capacity", "Year_matriculation", "Seniority"]
BIGINT_COLUMNS = [
    "Policies_in_force",
    "Max_policies",
    "Max_products",
    "N_claims_year",
    "N_claims_history",
]
NUMERIC_COLUMNS = [*DOUBLE_COLUMNS, *INT_COLUMNS, *BIGINT_COLUMNS]
CODE_COLUMNS = [
    "Distribution_channel",
    "Lapse",
    "Payment",
    "Type_risk",
    "Area",
    "Second_driver",
    "N_doors",
]
PII_COLUMNS = ["First_Name", "Last_Name", "ZipCode", "LicensePlateNumber", "SSN"]
POLICY_COLUMNS = """
    ID Date_start_contract Date_last_renewal Date_next_renewal Date_birth Date_driving_licence Distribution_channel
    Seniority Policies_in_force Max_policies Max_products Lapse Date_lapse Payment Premium Cost_claims_year
    N_claims_year N_claims_history R_Claims_history Type_risk Area Second_driver Year_matriculation Power
    Cylinder_capacity Value_vehicle N_doors Type_fuel Length Weight
""".split()
POLICY_YEAR_KEY = "ID, LicensePlateNumber, Date_last_renewal"

# Date formats accepted by the two profiles, in order of precedence.
ALL_DATE_FORMATS = (
    "Y-M-D h:m:s.f, Y-M-D h:m:s, Y-M-D, D/M/Y, M/D/Y, Y/M/D, D-M-Y, M-D-Y, D.M.Y, Y.M.D, "
    "Mon D Y, D Mon Y, Month D Y, D Month Y"
).split(", ")
AUDITED_DATE_FORMATS = ["Y-M-D", "D/M/Y", "M/D/Y", "D-M-Y", "Y/M/D", "D.M.Y"]

# Maps each format token to a strptime directive and a regex that rejects input strptime would parse too leniently.
_DATE_FORMAT_FIELDS = {
    "Month": ("%B", "[A-Za-z]+"),
    "Mon": ("%b", "[A-Za-z]{3}"),
    "Y": ("%Y", r"([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])"),
    "M": ("%m", r"\d\d?"),
    "D": ("%d", r"\d\d?"),
    "h": ("%H", r"\d\d?"),
    "m": ("%M", r"\d\d?"),
    "s": ("%S", r"\d\d?"),
    "f": ("%f", r"\d{1,6}"),
    ".": (".", r"\."),
}


def comma_join(items: Iterable[str]) -> str:
    """Join the items into a comma-separated string."""
    return ", ".join(items)


def map_columns(columns: Iterable[str], transform: Callable[[str], str]) -> str:
    """Build a select list that applies `transform` to each column and preserves its name."""
    return comma_join(f"{transform(name)} AS {name}" for name in columns)


def union_all(statements: Iterable[str]) -> str:
    """Combine the statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def parse_date(text: str, date_formats: Iterable[str] = tuple(ALL_DATE_FORMATS)) -> str:
    """Return SQL that parses a string as a date using the first matching format."""
    parse_exprs = []
    for date_format in date_formats:
        parts = [
            _DATE_FORMAT_FIELDS.get(token, (token, token))
            for token in re.findall("Month|Mon|.", date_format)
        ]
        strptime_format, pattern = map("".join, zip(*parts))
        parse_exprs.append(
            f"if(regexp_full_match({text}, '{pattern}'), try_strptime({text}, '{strptime_format}'), NULL)"
        )
    return f"coalesce({comma_join(parse_exprs)})::DATE"


def audited_date(text: str) -> str:
    """Return SQL that parses a string as a date using the audited profile's formats."""
    return parse_date(text, AUDITED_DATE_FORMATS)


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses a string as an integer."""
    return rf"try_cast(regexp_extract({text}, '^[ \t\r\n]*([+-]?\d+)[ \t\r\n]*$', 1) AS {sql_type})"


def parse_double(text: str) -> str:
    """Return SQL that parses a string as a double."""
    number_pattern = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)"
    return rf"try_cast(regexp_extract({text}, '(?i)^[ \t\r\n]*({number_pattern})[ \t\r\n]*$', 1) AS DOUBLE)"


def number_of(name: str) -> str:
    """Return SQL that casts one of the fourteen numeric columns to a string and parses it as its target type."""
    text = f"{name}::VARCHAR"
    return (
        parse_double(text)
        if name in DOUBLE_COLUMNS
        else parse_integer(text, "INTEGER" if name in INT_COLUMNS else "BIGINT")
    )


def null_unless(condition: str, value: str) -> str:
    """Return SQL that evaluates to `value` when `condition` is true, and null otherwise."""
    return f"CASE WHEN {condition} THEN {value} END"


def finite(name: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return null_unless(f"isfinite({name})", name)


def is_null_token(text: str) -> str:
    """Return SQL that checks whether a string is a placeholder for a missing date."""
    return f"lower({text}) IN ('', 'nan', 'nat', 'none', 'null')"


def unless_spaces(name: str) -> str:
    """Return SQL that replaces empty or space-only strings with null."""
    return null_unless(f"replace({name}, ' ', '') <> ''", name)


def unless_white_space(name: str) -> str:
    """Return SQL that replaces empty or whitespace-only strings with null."""
    return null_unless(
        rf"NOT regexp_full_match({name}, '[\pZ\t-\r\x1c-\x1f\x85]*')", name
    )


def warehouse_number(name: str) -> str:
    """Return SQL that applies the warehouse profile's sign and year rules to a parsed number."""
    if name == "Year_matriculation":
        return null_unless(f"{name} BETWEEN 1900 AND 2025", name)
    return (
        f"abs({name})"
        if name in MONEY_COLUMNS
        else null_unless(f"NOT {name} < 0", name)
    )


def audited_number(name: str) -> str:
    """Return SQL that applies the audited profile's rules to a parsed number."""
    if name == "Year_matriculation":
        return warehouse_number(name)
    return null_unless(f"NOT ({name} < 0 OR isnan({name}))", name)


def is_birth_date_in_range(birth_date: str, run_date: str = "2025-06-01") -> str:
    """Return SQL that checks whether the age on `run_date` is between 16 and 110."""
    return f"DATE '{run_date}' - {birth_date} BETWEEN 5844 AND 40177"


def _format_iso_date(name: str) -> str:
    return f"({null_unless(is_birth_date_in_range(name), name) if name == 'Date_birth' else name})::VARCHAR"


def warehouse_clean(
    source: str,
    string_columns: Iterable[str] = (),
    date_columns: Iterable[str] = tuple(DATE_COLUMNS),
    numeric_columns: Iterable[str] = tuple(NUMERIC_COLUMNS),
) -> str:
    """Build a query that cleans `source` with the warehouse profile, without adding lineage columns.

    `string_columns` lists the string columns to clean in addition to Type_fuel.
    """
    return f"""
        SELECT * REPLACE ({map_columns(["Weight", "Length", "Seniority"], lambda name: f"nullif({name}, 0)")})
        FROM (
            SELECT * REPLACE (
                {map_columns(date_columns, _format_iso_date)},
                {map_columns(numeric_columns, warehouse_number)},
                {map_columns(["Type_fuel", *string_columns], unless_spaces)}
            )
            FROM (SELECT * REPLACE ({map_columns(date_columns, lambda name: parse_date(f"{name}::VARCHAR"))}, {map_columns(numeric_columns, number_of)})
                  FROM {source})
        )"""


def with_lineage(clean_query: str) -> str:
    """Build a query that adds the three lineage columns to `clean_query`."""
    return f"""
        SELECT *, '2025-06-01 12:00:00' AS Processing_Timestamp, {DATA_VERSION} AS Data_Version,
               coalesce(Date_last_renewal, '2025-06-01 12:00:00') AS Last_Modified
        FROM ({clean_query})"""


def audited_clean(source: str, string_columns: Iterable[str] = ()) -> str:
    """Build a query that cleans `source` with the audited profile.

    `string_columns` lists the string columns to clean in addition to Type_fuel.
    """
    return f"""
        SELECT * REPLACE (
            {map_columns(DATE_COLUMNS, _format_iso_date)}, {map_columns(NUMERIC_COLUMNS, audited_number)}, {map_columns(["Type_fuel", *string_columns], unless_white_space)}
        )
        FROM (SELECT * REPLACE ({map_columns(DATE_COLUMNS, audited_date)}, {map_columns(NUMERIC_COLUMNS, number_of)})
              FROM {source})"""


def build_change_log(
    source: str, run_date: str = "2025-06-01", context: str = "ID, Date_start_contract"
) -> str:
    """Build the change log query for `source`, without the logged_at and run_date columns."""
    unpivot_query = union_all(
        f"SELECT {context}, '{name}' AS column_name, {name} AS old_value, "
        f"{'NULL' if name in DATE_COLUMNS else number_of(name)}::DOUBLE AS number FROM logged_rows WHERE {name} IS NOT NULL"
        for name in DATE_COLUMNS + NUMERIC_COLUMNS
    )
    return f"""
        WITH logged_rows AS MATERIALIZED (FROM {source}),
        readings AS (
            SELECT *, column_name LIKE 'Date%' AS is_date, column_name = 'Date_birth' AS is_birth,
                   column_name = 'Year_matriculation' AS is_year, {audited_date("old_value")} AS day
            FROM ({unpivot_query})
        ),
        fired AS (
            SELECT *, unnest([
                if(is_date AND day::VARCHAR <> old_value, 'date_standardized', NULL),
                if(is_date AND day IS NULL AND NOT {is_null_token("old_value")}, 'date_unparsable', NULL),
                if(is_birth AND day IS NULL AND NOT {is_null_token("old_value")}, 'birth_date_invalid', NULL),
                if(is_birth AND NOT {is_birth_date_in_range("day", run_date)}, 'age_unrealistic', NULL),
                if(is_year AND number IS NULL, 'year_invalid', NULL),
                if(is_year AND number NOT BETWEEN 1900 AND 2025, 'year_out_of_range', NULL),
                if(NOT is_date AND NOT is_year AND number IS NULL, 'numeric_invalid', NULL),
                if(NOT is_year AND number < 0, 'negative_removed', NULL)
            ]) AS rule
            FROM readings
        )
        SELECT {context}, column_name, rule, old_value, if(rule = 'date_standardized', day::VARCHAR, NULL) AS new_value,
               if(rule = 'age_unrealistic', (DATE '{run_date}' - day) / 365.25, NULL)::DECIMAL(6, 1) AS age_years
        FROM fired WHERE rule IS NOT NULL"""


def to_decimal(name: str, sql_type: str = "DECIMAL(10, 2)") -> str:
    """Return SQL that casts a double to a decimal via its shortest string form, with null on NaN or overflow."""
    return f"try_cast({name}::VARCHAR AS {sql_type})"


def is_safe_cast(name: str, cast_expr: str) -> str:
    """Return SQL that checks whether a numeric cast succeeds. Null and NaN inputs count as safe."""
    return f"({name} IS NULL OR isnan({name}) OR {cast_expr} IS NOT NULL)"


def money_sum(amount: str) -> str:
    """Return SQL that sums monetary amounts, treating nulls and empty input as 0."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(20, 2)"


def _smallint_conversion(name: str) -> tuple[str, str]:
    return name, f"try_cast({name} AS SMALLINT)"


# Maps each numeric fact column to its source column in the clean table and its cast expression.
FACT_NUMERIC_CASTS = {
    **{
        name: _smallint_conversion(name)
        for name in "Distribution_channel Seniority Policies_in_force Max_policies Max_products".split()
        + "Lapse Payment Type_risk Second_driver".split()
    },
    "Premium": ("Premium", to_decimal("Premium")),
    "Cost_claims_current_year": ("Cost_claims_year", to_decimal("Cost_claims_year")),
    "N_claims_current_year": _smallint_conversion("N_claims_year"),
    "N_claims_total_history": _smallint_conversion("N_claims_history"),
    "R_Claims_total_history": ("R_Claims_history", to_decimal("R_Claims_history")),
}
VALID_FACT_CONDITION = " AND ".join(
    [
        "ID IS NOT NULL AND LicensePlateNumber IS NOT NULL AND Date_start_contract IS NOT NULL"
    ]
    + [is_safe_cast(*cast_spec) for cast_spec in FACT_NUMERIC_CASTS.values()]
)


def select_facts(clean_query: str, carried: str = "") -> str:
    """Build a query that selects fact rows from `clean_query`, which must include the lineage columns."""
    numeric_exprs = [
        f"{cast_expr} AS {name}" for name, (_, cast_expr) in FACT_NUMERIC_CASTS.items()
    ]
    return f"""
        WITH cleaned AS MATERIALIZED ({clean_query})
        SELECT {carried} ID AS customer_id, LicensePlateNumber AS vehicle_id,
               {map_columns(DATE_COLUMNS[:3], lambda name: f"{name}::DATE")},
               {comma_join(numeric_exprs[:6])}, Date_lapse::DATE AS Date_lapse, {comma_join(numeric_exprs[6:])},
               Data_Version AS source_data_version, Processing_Timestamp::TIMESTAMP AS source_processing_timestamp,
               Last_Modified[:10]::DATE AS source_last_modified, {RUN_TIME} AS dw_fact_load_timestamp
        FROM cleaned WHERE {VALID_FACT_CONDITION}"""


CLEAN_RAW = warehouse_clean("policies_raw")
CLEAN_PII = with_lineage(warehouse_clean("policies_pii", PII_COLUMNS))
CLEAN_FEED = with_lineage(
    warehouse_clean("(SELECT DISTINCT * FROM policy_feed)", PII_COLUMNS)
)
TYPED_NUMERIC_COLUMNS = [name for name in NUMERIC_COLUMNS if name != "Max_products"]
_TYPED_DATE_COLUMNS = [*DATE_COLUMNS, "Last_Modified", "updated_by", "QUOTE_DATE"]
CLEAN_TYPED = f"""
    SELECT *, '2025-06-01 12:00:00' AS Processing_Timestamp, {DATA_VERSION} AS Data_Version
    FROM ({warehouse_clean("policies_typed", ["Notes"], _TYPED_DATE_COLUMNS, TYPED_NUMERIC_COLUMNS)})"""
FACTS = select_facts(CLEAN_PII)
