"""Parse dates from strings.

A date format such as "D/M/Y" or "Mon D Y" consists of literal separators and these fields:

    Y        four digits, not 0000       Mon      English three-letter month, case-insensitive
    M, D     one or two digits           Month    English full month name, case-insensitive
    h, m, s  one or two digits           f        one to six digits

Trying Spark's date formats in sequence costs a Java exception per failed attempt. Instead, a single regex
normalizes any accepted format to year-month-day, and a single cast validates the date.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from policymill.functions.columns import first_matching_label

# Strings that represent a missing date (case-insensitive).
NULL_TOKENS = ("", "nan", "nat", "none", "null")

MONTHS = "January February March April May June July August September October November December".split()

_FIELD_PATTERNS = {
    "Month": "(?=(?i:" + "|".join(MONTHS) + ")(?![A-Za-z]))(...)[A-Za-z]*+",
    "Mon": "((?i:" + "|".join(month[:3] for month in MONTHS) + "))",
    "Y": r"((?!0000)\d{4})",
    "M": "(1[0-2]|0?[1-9])",
    "D": r"([12]\d|3[01]|0?[1-9])",
    "h": r"(?:[01]?\d|2[0-3])",
    "m": r"[0-5]?\d",
    "s": r"[0-5]?\d",
    "f": r"\d{1,6}",
}
_TOKEN = re.compile("Month|Mon|.")


def _format_to_regex(spelling: str) -> str:
    """Convert a date format to a regex with capture groups for year, month and day."""
    return "".join(
        _FIELD_PATTERNS.get(token) or re.escape(token)
        for token in _TOKEN.findall(spelling)
    )


def _get_field_order(spelling: str) -> list[str]:
    order = [token[0] for token in _TOKEN.findall(spelling) if token[0] in "YMD"]
    if sorted(order) != ["D", "M", "Y"]:
        raise ValueError(
            f"a date spelling needs one year, one month and one day: {spelling!r}"
        )
    return order


def _formats_to_regex(formats: Sequence[str], *extra_patterns: str) -> str:
    return (
        r"(?s)^(?:"
        + "|".join([*map(_format_to_regex, formats), *extra_patterns])
        + r")\z"
    )


def _is_preferred_format(spelling: str, formats: Sequence[str]) -> bool:
    """Check that a format is in `formats` and is not preceded by its variant with day and month swapped."""
    swapped_format = spelling.translate(str.maketrans("DM", "MD"))
    return (
        spelling in formats and swapped_format not in formats[: formats.index(spelling)]
    )


def _reorder_to_ymd(text: Column, formats: Sequence[str]) -> Column:
    """Reorder text to year-month-day using the first matching format. Other formats' capture groups stay empty."""
    field_orders = [_get_field_order(fmt) for fmt in formats]
    replacement = "-".join(
        "".join(
            f"${3 * i + order.index(field) + 1}" for i, order in enumerate(field_orders)
        )
        for field in "YMD"
    )
    reordered = F.regexp_replace(text, _formats_to_regex(formats, ".*"), replacement)

    # Fast path: most values are zero-padded and use one of two formats, which need only a third of the work.
    if _is_preferred_format("Y-M-D", formats):
        reordered = F.when(
            text.rlike(r"^[12]\d\d\d-(?:0\d|1[0-2])-\d\d\z"), text
        ).otherwise(reordered)
    if _is_preferred_format("D/M/Y", formats):
        sliced = F.concat_ws(
            "-",
            F.substring(text, 7, 4),
            F.substring(text, 4, 2),
            F.substring(text, 1, 2),
        )
        reordered = F.when(
            text.rlike(r"^\d\d/(?:0\d|1[0-2])/[12]\d\d\d\z"), sliced
        ).otherwise(reordered)
    return reordered


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse text with the first format that fully matches and yields a valid date. Return null if none does."""
    # One attempt is enough: if the first match is invalid, its day is above 28 and can't be a month in another format.
    numeric_formats = [fmt for fmt in formats if "Mon" not in fmt]
    month_name_formats = [fmt for fmt in formats if "Mon" in fmt]
    candidates = []
    if numeric_formats:
        candidates.append(_reorder_to_ymd(text, numeric_formats).try_cast("date"))
    if month_name_formats:
        parsed_date = F.try_to_date(
            _reorder_to_ymd(text, month_name_formats), "yyyy-MMM-d"
        )
        candidates.append(
            F.when(text.rlike(_formats_to_regex(month_name_formats)), parsed_date)
        )
    return F.coalesce(*candidates)


def detect_date_format(text: Column, formats: Sequence[str]) -> Column:
    """Return the format that `parse_date` uses for the text, or null if it can't be parsed."""
    return first_matching_label(
        (parse_date(text, [fmt]).isNotNull(), fmt) for fmt in formats
    )


def is_null_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Check whether the untrimmed text is one of `tokens`, ignoring case."""
    return text.rlike(r"(?i)^(?:" + "|".join(map(re.escape, tokens)) + r")\z")


def to_utc_instant(naive_timestamp: Column) -> Column:
    """Interpret a naive timestamp or timestamp string as UTC, regardless of the session time zone."""
    return F.concat(naive_timestamp.cast("string"), F.lit("Z")).cast("timestamp")
