"""DuckDB reference SQL for the queries in `deliveries`."""

from policymill.plans import dataset_sql as sql
from policymill.plans.dataset_sql import (
    CODE_COLUMNS,
    POLICY_COLUMNS,
    parse_double,
    map_columns,
    parse_integer,
    null_unless,
)

# CSV field values treated as null.
_CSV_NULL_TOKENS = """(
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A',
    '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
)"""

_PARSE_CSV_TEMPLATE = """
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
        FROM (
            SELECT * REPLACE (if(line_no = 1 AND line_text ^@ chr(65279), line_text[2:], line_text) AS line_text)
            FROM {archive}
        )
    ),
    files AS (
        SELECT file_id, coalesce(any_value(fields) FILTER (line_no = 1 AND line_text <> ''), []) AS names
        FROM split GROUP BY file_id
    ),
    lines AS (
        SELECT file_id, names, fields, CASE
            WHEN line_text = '' THEN 'empty'
            WHEN fields IS NULL OR len(fields) > len(names) THEN 'malformed'
            WHEN len(fields) < len(names) THEN 'short'
            ELSE 'full'
        END AS status
        FROM split JOIN files USING (file_id) WHERE line_no <> 1
    ),
    records AS (FROM lines WHERE list_contains(names, 'ID') AND status IN ('short', 'full'))"""
_POLICY_CSV_CTES = _PARSE_CSV_TEMPLATE.format(archive="policy_csv_lines")
_BROKER_CSV_CTES = _PARSE_CSV_TEMPLATE.format(archive="broker_csv_lines")


def _extract_field(name: str) -> str:
    field_expr = f"fields[list_position(names, {name})]"
    return null_unless(f"{field_expr} NOT IN {_CSV_NULL_TOKENS}", field_expr)


def _extract_typed_field(name: str) -> str:
    field_expr = _extract_field(f"'{name}'")
    if name in CODE_COLUMNS:
        return parse_integer(field_expr, "INTEGER")
    return {
        "ID": parse_integer(field_expr),
        "R_Claims_history": parse_double(field_expr),
    }.get(name, field_expr)


def _format_name_difference(names: str, excluded_names: str) -> str:
    difference_expr = (
        f"list_filter({names}, lambda name: NOT list_contains({excluded_names}, name))"
    )
    return f"coalesce(array_to_string(list_sort(list_distinct({difference_expr})), ','), '')"


READ_POLICY_CSV = f"{_POLICY_CSV_CTES} SELECT file_id, {map_columns(POLICY_COLUMNS, _extract_typed_field)} FROM records"

DELIVERED_CELLS = f"""{_POLICY_CSV_CTES}
    SELECT file_id, column_name, {_extract_field("column_name")} AS text
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM records)"""


def select_typed_records(column_types: dict[str, str]) -> str:
    """Build a query that selects the given columns from the policy_csv_lines records, cast to the given types."""
    select_exprs = [
        f'({_extract_field(repr(name))})::{sql_type} AS "{name}"'
        for name, sql_type in column_types.items()
    ]
    return f"{_POLICY_CSV_CTES} SELECT file_id, {sql.comma_join(select_exprs)} FROM records"


PROCESS_BROKER_DELIVERIES = f"""{_BROKER_CSV_CTES},
    cells AS (
        SELECT file_id, {map_columns(["ID", "Date_last_renewal", "Premium"], _extract_typed_field)}, column_name,
               {_extract_field("column_name")} AS text
        FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM records)
        WHERE column_name NOT IN {("", *POLICY_COLUMNS, *sql.PII_COLUMNS)}
    )
    SELECT file_id, ID, {sql.audited_date("Date_last_renewal")}::VARCHAR AS Date_last_renewal,
           {sql.audited_number(parse_double("Premium"))} AS Premium, column_name,
           if(column_name LIKE '%Date%', {sql.audited_date("text")}::VARCHAR, {sql.unless_white_space("text")})
               AS clean_value
    FROM cells"""

VALIDATE_CSV_FILES = f"""{_POLICY_CSV_CTES}
    SELECT file_id, list_contains(names, 'ID') AS accepted,
           {_format_name_difference(str(POLICY_COLUMNS), "names")} AS missing_columns,
           {_format_name_difference("names", str(POLICY_COLUMNS))} AS unknown_columns,
           count(*) FILTER (status = 'empty') AS empty_lines, count(*) FILTER (status = 'malformed') AS malformed_lines,
           count(*) FILTER (status = 'short') AS short_lines, count(*) FILTER (status = 'full') AS full_lines
    FROM files LEFT JOIN (SELECT file_id, status FROM lines) USING (file_id)
    GROUP BY file_id, names"""

INFER_CSV_TYPES = f"""
    WITH cells AS ({DELIVERED_CELLS})
    SELECT file_id, column_name, CASE
               WHEN count({parse_integer("text")}) = count(*) THEN 'bigint'
               WHEN count({parse_double("text")}) = count(text) THEN 'double'
               ELSE 'string'
           END AS inferred_type,
           count(*) - count(text) AS missing_values
    FROM cells GROUP BY file_id, column_name"""

_TEXT_COLUMNS = [
    name
    for name in POLICY_COLUMNS
    if name not in (*CODE_COLUMNS, "ID", "R_Claims_history")
]
_TEXT_COLUMNS += ["First_Name", "Last_Name", "ZipCode", "LicensePlateNumber", "SSN"]

EXPORT_POLICY_CSV = f"""
    SELECT * REPLACE ({map_columns(_TEXT_COLUMNS, lambda name: f"nullif({name}, '')")}) FROM policies_pii"""
