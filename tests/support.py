"""Helpers shared by the tests."""

import math
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from policymill.schema import FEED_SCHEMA, PII_COLUMNS, RAW_POLICY_SCHEMA

RUN_TIME = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)

PII_POLICY_SCHEMA = StructType(
    [*RAW_POLICY_SCHEMA, *(FEED_SCHEMA[name] for name in PII_COLUMNS)]
)

# A valid raw policy row. All personal data is synthetic.
_VALID_POLICY = dict(
    ID=1,
    Date_start_contract="15/03/2020",
    Date_last_renewal="15/03/2022",
    Date_next_renewal="15/03/2023",
    Date_birth="21/05/1980",
    Date_driving_licence="14/09/2001",
    Distribution_channel=0,
    Seniority="3",
    Policies_in_force="1",
    Max_policies="2",
    Max_products="1",
    Lapse=0,
    Date_lapse=None,
    Payment=0,
    Premium="400.50",
    Cost_claims_year="0",
    N_claims_year="0",
    N_claims_history="1",
    R_Claims_history=0.25,
    Type_risk=3,
    Area=0,
    Second_driver=0,
    Year_matriculation="2016",
    Power="110",
    Cylinder_capacity="1600",
    Value_vehicle="20000",
    N_doors=5,
    Type_fuel="P",
    Length="4.2",
    Weight="1250",
    First_Name="Odalin",
    Last_Name="Verwick",
    ZipCode="01234",
    LicensePlateNumber="AAA-0001",
    SSN="900-00-0001",
)


def make_policy(**overrides) -> dict:
    """Build a raw policy row, including PII fields, with the given overrides."""
    return _VALID_POLICY | overrides


def message(message_id: int, minute: int = 0, **overrides) -> dict:
    """Build a feed message for a `make_policy()` row, timestamped at the given minute."""
    event_time = datetime(2025, 3, 1, 9, minute)
    return dict(
        message_id=message_id,
        changed_at=event_time,
        received_at=event_time,
        is_deleted=False,
    ) | make_policy(**overrides)


def make_df(
    spark: SparkSession, rows: list, schema: StructType | str = PII_POLICY_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _normalize_nan(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (type(value).__name__, value) for value in row if not isinstance(value, float)
    ]
    return [
        (type_name, 0 if value is None else value) for type_name, value in non_floats
    ], [
        (position, value)
        for position, value in enumerate(row)
        if isinstance(value, float)
    ]


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, normalizing NaN to 'NaN' and timestamps to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*[map(_normalize_nan, column.to_pylist()) for column in table.columns]),
        key=_sort_key,
    )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _compare_cells(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        is_equal = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    else:
        is_equal = (
            pc.equal(actual, expected.cast(actual.type)).fill_null(True).to_numpy()
        )
    return is_equal & pc.equal(actual.is_null(), expected.is_null()).to_numpy()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance, as summation order varies."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected), (
        _schema_signature(actual),
        _schema_signature(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        for row in np.flatnonzero(~_compare_cells(actual[name], expected[name])):
            raise AssertionError(
                f"{name} should be {expected[name][row]!r} in {actual.slice(row, 1).to_pylist()}"
            )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def list_data_files(location: str) -> set[Path]:
    """Recursively list the part files under a local directory."""
    return set(Path(urlparse(location).path).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
