"""The change log: one row for each correction made during cleaning.

    date_standardized    a date parses and is reformatted
    date_unparsable      a date fails to parse, and is neither null nor a null token
    birth_date_invalid   the same for a birth date, which is logged under both rules
    age_unrealistic      a birth date parses, but the age is out of range
    year_invalid         a year is present but isn't an integer
    year_out_of_range    a year parses, but is out of range
    numeric_invalid      any other number is present but fails to parse
    negative_removed     a number parses, but is set to null because it is negative

Null tokens, NaN, zero placeholders, truncated fractions and blank strings are cleaned without being logged. The log
uses the same parsers and bounds as `cleaning.clean`, runs in one scan without a shuffle, and supports streaming.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from policymill.clock import to_utc
from policymill.functions.columns import column, isolate_codegen, first_matching_label
from policymill.functions.dates import is_null_token, parse_date
from policymill.functions.numbers import SUPPORTED_NUMBER_TYPES, parse_number
from policymill.operators.cleaning import (
    TEMPORAL_TYPES,
    find_date_columns,
    number_reader,
)
from policymill.operators.frames import existing_columns, select_once
from policymill.profiles import AUDITED_PROFILE, DAYS_PER_YEAR, CleaningProfile
from policymill.schema import KEY, CONTRACT_START

PARSE_FAILURE_RULES = ("date_unparsable", "numeric_invalid", "year_invalid")

# Each log row with one of these rules corresponds to exactly one value that cleaning set to null.
REMOVAL_RULES = (
    *PARSE_FAILURE_RULES,
    "age_unrealistic",
    "year_out_of_range",
    "negative_removed",
)

# The type of check applied to a cell. A birth date gets both the _DATE and the _BIRTH check.
_DATE, _BIRTH, _YEAR, _UNSIGNED, _SIGNED = range(5)


def _build_cell_struct(
    name: str, check: int, type_index: int, old_value: Column, text: Column
) -> Column:
    metadata = (
        F.lit(name).alias("column_name"),
        F.lit(check).alias("_check"),
        F.lit(type_index).alias("_type"),
    )
    return F.struct(*metadata, old_value.alias("old_value"), text.alias("_text"))


def _cells(df: DataFrame, profile: CleaningProfile) -> Iterator[Column]:
    """Yield one struct per check on a row. `_text` holds the raw string, or a converted typed value as a string."""
    for name in find_date_columns(df.schema, profile):
        old_value = column(name).cast("string")
        is_temporal = isinstance(df.schema[name].dataType, TEMPORAL_TYPES)
        text = column(name).cast("date").cast("string") if is_temporal else old_value
        for check in (_DATE, _BIRTH) if name in profile.birth_columns else (_DATE,):
            yield _build_cell_struct(name, check, -1, old_value, text)

    for name in existing_columns(df, profile.number_types):
        data_type = df.schema[name].dataType
        target_type = profile.number_types[name]
        old_value = text = column(name)
        if not isinstance(data_type, StringType):
            non_nan = (
                F.nanvl(old_value, F.lit(None))
                if isinstance(data_type, (DoubleType, FloatType))
                else old_value
            )
            old_value = non_nan.cast("string")
            text = number_reader(
                name, data_type, target_type, profile.truncate_fractions
            ).cast("string")
        check = (
            _YEAR
            if name in profile.year_columns
            else _UNSIGNED if name in profile.never_negative else _SIGNED
        )
        yield _build_cell_struct(
            name, check, SUPPORTED_NUMBER_TYPES.index(target_type), old_value, text
        )


def _triggered_rule(profile: CleaningProfile, run_time: datetime) -> Column:
    """Return the name of the rule that a parsed cell triggers, or null if there is none."""
    check, old_value, parsed_date, number = map(
        F.col, ["_check", "old_value", "_day", "_number"]
    )
    is_unparsable = parsed_date.isNull() & ~is_null_token(old_value)
    return first_matching_label(
        [
            ((check == _DATE) & (F.col("_iso") != old_value), "date_standardized"),
            ((check == _DATE) & is_unparsable, "date_unparsable"),
            ((check == _BIRTH) & is_unparsable, "birth_date_invalid"),
            (
                (check == _BIRTH)
                & ~parsed_date.between(*profile.birth_bounds(run_time)),
                "age_unrealistic",
            ),
            ((check == _YEAR) & number.isNull(), "year_invalid"),
            (
                (check == _YEAR) & ~number.between(*profile.year_bounds(run_time)),
                "year_out_of_range",
            ),
            (check.isin(_UNSIGNED, _SIGNED) & number.isNull(), "numeric_invalid"),
            ((check == _UNSIGNED) & (number < 0), "negative_removed"),
        ]
    )


def build_change_log(
    df: DataFrame,
    run_time: datetime,
    profile: CleaningProfile = AUDITED_PROFILE,
    context: Sequence[str] = (KEY, CONTRACT_START),
) -> DataFrame:
    """Build a log of the corrections made when `df` is cleaned with `profile`.

    Returns the raw `context` columns, then column_name, rule, old_value, new_value (for date_standardized),
    age_years (for age_unrealistic), logged_at and run_date.
    """
    run_time = to_utc(run_time)
    context = [column(name) for name in existing_columns(df, context)]
    null_string = F.lit(None).cast("string")
    cells = list(_cells(df, profile)) or [
        _build_cell_struct("", _DATE, -1, null_string, null_string)
    ]

    # Unpivot rows into cells first, so that each parser is compiled once rather than once per column.
    text = F.col("_text")
    parsed_date = F.col("_day")
    rule = F.col("rule")
    parse_exprs = {
        "_day": F.when(
            F.col("_check").isin(_DATE, _BIRTH), parse_date(text, profile.spellings)
        ),
        "_number": first_matching_label(
            (F.col("_type") == index, parse_number(text, number_type).cast("double"))
            for index, number_type in enumerate(SUPPORTED_NUMBER_TYPES)
        ),
    }
    checked_df = (
        df.select(*context, F.inline(F.array(*cells)))
        .where(F.col("old_value").isNotNull())
        .withColumns(
            {name: isolate_codegen(expr) for name, expr in parse_exprs.items()}
        )
        .withColumn("_iso", parsed_date.cast("string"))
        .withColumn("rule", isolate_codegen(_triggered_rule(profile, run_time)))
    )
    age = F.datediff(F.lit(run_time.date()), parsed_date) / DAYS_PER_YEAR
    changes_df = select_once(
        checked_df,
        *context,
        "column_name",
        "rule",
        "old_value",
        F.when(rule == "date_standardized", F.col("_iso")).alias("new_value"),
        F.when(rule == "age_unrealistic", age.cast("decimal(6,1)")).alias("age_years"),
        where=rule.isNotNull(),
    )
    return changes_df.withColumns(
        {"logged_at": F.lit(run_time), "run_date": F.lit(run_time.date())}
    )
