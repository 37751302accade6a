"""Cast rows to a target schema and identify rows that fail validation.

A value is rejected if it is 'missing' from a required column, would 'overflow' an integer or decimal type, or is a
string that can't be parsed as the target type ('unreadable'). Validation runs up front, so invalid rows are caught
before they can fail a load.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from policymill.functions.columns import column, first_matching_label
from policymill.functions.dates import to_utc_instant
from policymill.operators.frames import select_once

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_FLOATING_TYPES = (DoubleType, FloatType)


def _cast_column(source_field: StructField, target_type: DataType) -> Column:
    value = column(source_field.name)
    if source_field.dataType == target_type:
        return value
    if isinstance(source_field.dataType, StringType) and isinstance(
        target_type, TimestampType
    ):
        return to_utc_instant(value).alias(source_field.name)
    if isinstance(source_field.dataType, _FLOATING_TYPES) and isinstance(
        target_type, (IntegralType, DecimalType)
    ):
        value = F.nanvl(value, F.lit(None))
    return value.cast(target_type).alias(source_field.name)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name, ordered and cast to match `schema`. Filter out invalid rows before calling this.

    Integer casts truncate, decimal casts round half away from zero, and both convert NaN to null. Strings cast to
    timestamps are parsed as UTC. Columns missing from `df` are filled with nulls.
    """
    source_fields = {field.name: field for field in df.schema}
    return df.select(
        *[
            (
                _cast_column(source_fields[field.name], field.dataType)
                if field.name in source_fields
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in schema
        ]
    )


def _overflows(
    value: Column, source_type: DataType, target_type: DataType
) -> Column | None:
    """Return a predicate for values that overflow `target_type`, or None if no check is needed for these types."""
    if source_type == target_type or not isinstance(source_type, NumericType):
        return None
    if isinstance(target_type, DecimalType):
        overflow_threshold = Decimal(
            f"{10**target_type.precision - 1}5e-{target_type.scale + 1}"
        )
        limit = (
            float(overflow_threshold)
            if isinstance(source_type, _FLOATING_TYPES)
            else overflow_threshold
        )
        is_out_of_range = (value >= limit) | (value <= -F.lit(limit))
    elif isinstance(target_type, IntegralType):
        limit = 2 ** (_INTEGER_BITS[target_type.simpleString()] - 1)
        if isinstance(source_type, IntegralType):
            is_out_of_range = ~value.between(-limit, limit - 1)
        else:
            is_out_of_range = (value >= float(limit)) | (value + float(limit) <= -1)
    else:
        return None
    return (
        is_out_of_range & ~F.isnan(value)
        if isinstance(source_type, _FLOATING_TYPES)
        else is_out_of_range
    )


def _is_unparsable(text: Column, target_type: DataType) -> Column:
    cast_input = (
        F.concat(text, F.lit("Z")) if isinstance(target_type, TimestampType) else text
    )
    return text.isNotNull() & cast_input.try_cast(target_type).isNull()


def build_rejection_reasons(
    df: DataFrame, schema: StructType, column_map: Mapping[str, str] | None = None
) -> dict[str, Column]:
    """Build a rejection reason expression (null if valid) for each column of `schema` that can fail validation.

    `column_map` maps schema column names to their source columns in `df`, where the names differ.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    reasons = {}
    for field in schema:
        name = (column_map or {}).get(field.name, field.name)
        if name not in source_types:
            if not field.nullable:
                raise ValueError(
                    f"column {name!r} is required, but the table has only {df.columns}"
                )
            continue
        cases = [] if field.nullable else [(column(name).isNull(), "missing")]
        is_out_of_range = _overflows(column(name), source_types[name], field.dataType)
        if is_out_of_range is not None:
            cases.append((is_out_of_range, "overflow"))
        if isinstance(source_types[name], StringType) and not isinstance(
            field.dataType, StringType
        ):
            cases.append((_is_unparsable(column(name), field.dataType), "unreadable"))
        if cases:
            reasons[field.name] = first_matching_label(cases)
    return reasons


def is_valid_row(reasons: Mapping[str, Column]) -> Column:
    """Return a predicate that is true when no reason from `build_rejection_reasons` applies to a row."""
    return F.coalesce(*reasons.values(), F.lit(None)).isNull()


def find_invalid_rows(
    df: DataFrame, schema: StructType, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Return invalid rows with their original values, plus a `faults` array of (column_name, reason, bad_value)."""
    reasons = build_rejection_reasons(df, schema, column_map)
    checks = []
    for name, reason in reasons.items():
        bad_value = F.when(
            reason == "overflow",
            column((column_map or {}).get(name, name)).cast("string"),
        )
        details = (
            F.lit(name).alias("column_name"),
            reason.alias("reason"),
            bad_value.cast("double").alias("bad_value"),
        )
        checks.append(F.struct(*details))
    failed_checks = F.filter(F.array(*checks), lambda check: check.reason.isNotNull())
    return select_once(df, "*", where=~is_valid_row(reasons)).withColumn(
        "faults", failed_checks
    )
