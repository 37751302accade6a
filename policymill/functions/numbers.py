"""Parse numbers from strings. Invalid values become null instead of raising an error."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

SUPPORTED_NUMBER_TYPES = ("int", "bigint", "double")

# Spark's casts validate syntax, but also accept Java literals such as '1d' and '0x1p3' and skip control characters.
# These patterns reject such input before the cast, and avoid the cost of an exception for most other invalid values.
_PADDING = r"[ \t\r\n]*+"
_INTEGER = rf"^{_PADDING}[+-]?\d++{_PADDING}\z"
_DECIMAL_OR_INFINITY = (
    rf"^(?:[-+0123456789.eE \t\r\n]++|{_PADDING}[+-]?(?i:inf|infinity){_PADDING})\z"
)
_NAN = rf"^{_PADDING}[+-]?(?i:nan){_PADDING}\z"


def parse_number(text: Column, number_type: str) -> Column:
    """Parse text as "int", "bigint" or "double", ignoring surrounding spaces, tabs and line breaks.

    Integers are an optional sign followed by ASCII digits, so '12.0' yields null. Doubles may also have a decimal
    point and an exponent, or be nan, inf or infinity (case-insensitive).
    """
    if number_type == "double":
        number = F.when(text.rlike(_DECIMAL_OR_INFINITY), text.try_cast("double"))
        return number.when(text.rlike(_NAN), float("nan"))
    if number_type in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER), text.try_cast(number_type))
    raise ValueError(
        f"numbers are read as one of {SUPPORTED_NUMBER_TYPES}, not {number_type!r}"
    )


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(
        (number >= -sys.float_info.max) & (number <= sys.float_info.max), number
    )


def total(name: str | Column, result_type: str = "bigint") -> Column:
    """Aggregate function: sum a column, treating nulls as 0 and returning 0 for empty input."""
    return F.coalesce(F.sum(name), F.lit(0)).cast(result_type)


def money_total(name: str | Column) -> Column:
    """Aggregate function: sum monetary amounts exactly, treating nulls as 0 and returning 0 for empty input."""
    return total(name, "decimal(20,2)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null where the denominator is 0."""
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )


def floor_to_multiple(value: Column, width: float) -> Column:
    """Round the value down to the nearest multiple of `width`."""
    return (F.floor(value / width) * width).cast("int")
