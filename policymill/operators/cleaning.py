"""Cleaning operators, and `clean`, which chains them according to a profile.

Each column operator preserves the row count, needs no shuffle, supports streaming and skips missing columns.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from policymill.functions.columns import column, isolate_codegen
from policymill.functions.dates import NULL_TOKENS, is_null_token, parse_date
from policymill.functions.numbers import finite, parse_number
from policymill.functions.text import is_spaces, is_white_space
from policymill.operators.frames import (
    columns_of_type,
    map_columns,
    existing_columns,
    select_once,
)
from policymill.profiles import CleaningProfile

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def find_date_columns(schema: StructType, profile: CleaningProfile) -> list[str]:
    """Return the names of the columns that the profile treats as dates.

    Names are matched by substring, so "date" also matches `updated_by`, whose values then become null. Use
    `reports.quality.preview_date_columns` to preview such data loss, and `not_dates` in `clean` to exclude columns.
    """
    return [
        field.name
        for field in schema
        if any(marker in field.name for marker in profile.date_markers)
        or (profile.dates_by_type and isinstance(field.dataType, TEMPORAL_TYPES))
    ]


# Both readers are cached because building their expressions takes hundreds of JVM calls.
@cache
def date_reader(name: str, data_type: DataType, spellings: tuple[str, ...]) -> Column:
    """Return an expression that converts a column of `data_type` to a date. Timestamps are truncated to the day."""
    if isinstance(data_type, TEMPORAL_TYPES):
        return column(name).cast("date")
    return isolate_codegen(parse_date(column(name).cast("string"), spellings))


@cache
def number_reader(
    name: str, data_type: DataType, number_type: str, truncate_fractions: bool = False
) -> Column:
    """Return an expression that converts a column of `data_type` to `number_type`; see `read_numbers`."""
    can_cast_directly = (
        isinstance(data_type, IntegralType) or data_type.simpleString() == number_type
    )
    if can_cast_directly or (truncate_fractions and isinstance(data_type, NumericType)):
        return column(name).try_cast(number_type)
    return isolate_codegen(parse_number(column(name).cast("string"), number_type))


def read_dates(
    df: DataFrame, columns: Iterable[str], spellings: Sequence[str]
) -> DataFrame:
    """Convert columns to DateType. Null tokens and strings that match no format in `spellings` become null."""
    return df.withColumns(
        {
            name: date_reader(name, df.schema[name].dataType, tuple(spellings))
            for name in existing_columns(df, columns)
        }
    )


def dates_to_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Format date and timestamp columns as yyyy-MM-dd strings."""
    return map_columns(df, columns, lambda value: value.cast("date").cast("string"))


def standardize_dates(
    df: DataFrame, columns: Sequence[str], spellings: Sequence[str]
) -> DataFrame:
    """Normalize dates that match a format in `spellings` to yyyy-MM-dd strings. Other values become null."""
    return dates_to_text(read_dates(df, columns, spellings), columns)


def read_numbers(
    df: DataFrame, types: Mapping[str, str], truncate_fractions: bool = False
) -> DataFrame:
    """Convert columns to "int", "bigint" or "double". Values that can't be converted become null.

    Fractional types are parsed from their string form, so the double 12.0 isn't a valid integer. With
    `truncate_fractions`, they are truncated toward zero instead.
    """
    return df.withColumns(
        {
            name: number_reader(
                name, df.schema[name].dataType, types[name], truncate_fractions
            )
            for name in existing_columns(df, types)
        }
    )


def tokens_to_null(
    df: DataFrame, columns: Iterable[str], tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace null tokens such as 'none' with null. Matching is case-insensitive and doesn't trim whitespace."""
    return map_columns(
        df, columns, lambda text: F.when(~is_null_token(text, tokens), text)
    )


def negative_to_abs(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace negative numbers with their absolute value."""
    return map_columns(df, columns, F.abs)


def negative_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace negative numbers with null. Zero and NaN are preserved."""
    return map_columns(df, columns, lambda number: F.when(number >= 0, number))


def zero_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace zeros used as missing-value placeholders with null."""
    return map_columns(df, columns, lambda number: F.when(number != 0, number))


def nan_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN with null."""
    return map_columns(df, columns, lambda number: F.when(~F.isnan(number), number))


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return map_columns(df, columns_of_type(df, DoubleType, FloatType), finite)


def out_of_range_to_null(
    df: DataFrame, columns: Iterable[str], low: float | date, high: float | date
) -> DataFrame:
    """Replace numbers or dates outside the inclusive range `low` to `high` with null."""
    return map_columns(
        df, columns, lambda value: F.when(value.between(low, high), value)
    )


def blank_to_null(
    df: DataFrame, columns: Iterable[str], any_white_space: bool = False
) -> DataFrame:
    """Replace empty or space-only strings with null. Other strings are left untrimmed."""
    is_blank = is_white_space if any_white_space else is_spaces
    return map_columns(df, columns, lambda text: F.when(~is_blank(text), text))


def repair_values(
    df: DataFrame, profile: CleaningProfile, run_time: datetime
) -> DataFrame:
    """Parse the profile's numeric columns, then apply its sign, year and age rules. Dates must already be parsed."""
    double_columns = [
        name
        for name, number_type in profile.number_types.items()
        if number_type == "double"
    ]
    return (
        df.transform(read_numbers, profile.number_types, profile.truncate_fractions)
        .transform(nan_to_null, double_columns if profile.nan_is_missing else ())
        .transform(negative_to_abs, profile.made_positive)
        .transform(negative_to_null, profile.never_negative)
        .transform(
            out_of_range_to_null, profile.year_columns, *profile.year_bounds(run_time)
        )
        .transform(
            out_of_range_to_null, profile.birth_columns, *profile.birth_bounds(run_time)
        )
    )


def clean(
    df: DataFrame,
    profile: CleaningProfile,
    run_time: datetime,
    *,
    not_dates: Sequence[str] = (),
    typed_dates: bool = False,
) -> DataFrame:
    """Apply all cleaning rules in a profile. The operation is idempotent.

    Args:
        run_time: The reference time for validating years and ages.
        not_dates: Columns to exclude from date parsing, even if their name or type matches.
        typed_dates: Return dates as DateType for downstream processing, instead of as yyyy-MM-dd strings.
    """
    date_columns = [
        name for name in find_date_columns(df.schema, profile) if name not in not_dates
    ]
    repaired_df = (
        df.transform(read_dates, date_columns, profile.spellings)
        .transform(repair_values, profile, run_time)
        .transform(zero_to_null, profile.zero_is_missing)
    )
    cleaned_df = blank_to_null(
        repaired_df,
        columns_of_type(repaired_df, StringType),
        profile.any_white_space_is_blank,
    )
    return cleaned_df if typed_dates else dates_to_text(cleaned_df, date_columns)


def deduplicate_cleaned_rows(
    df: DataFrame, profile: CleaningProfile, run_time: datetime
) -> DataFrame:
    """Return the distinct cleaned rows, with counts of their total (`copies`) and distinct (`raw_variants`) raw rows.

    Exact duplicates are aggregated first, so each distinct raw row is cleaned only once.
    """
    columns = [column(name) for name in df.columns]
    variants_df = df.groupBy(*columns).agg(F.count("*").alias("copies"))
    return (
        clean(select_once(variants_df, "*"), profile, run_time)
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("raw_variants"))
    )
