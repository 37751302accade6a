"""String predicates and helpers for parsing and serializing CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII separator characters.
_WHITESPACE_ONLY = r"(?U)^[\s\x1c-\x1f]*+\z"

# A CSV field either contains no double quotes or is fully quoted, with inner quotes escaped by doubling.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_VALID_CSV_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'\G"?((?<="){_QUOTED_CONTENT}|[^",]*+)"?,'


def is_spaces(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces (U+0020)."""
    return F.trim(text) == ""


def is_white_space(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace of any kind."""
    return text.rlike(_WHITESPACE_ONLY)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields, or return null if its quoting is malformed.

    Outer quotes are removed, but inner quotes remain escaped: pass each field you use through `undouble_quotes`.
    """
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_CSV_LINE), fields
    )


def undouble_quotes(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by `split_csv_line`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def join_csv_line(values: Column) -> Column:
    """Serialize an array of single-line strings as a CSV line, quoting where needed. Nulls become empty fields."""

    def quote_if_needed(value: Column) -> Column:
        quoted_value = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike('[",\ufeff]'), quoted_value).otherwise(value)

    return F.array_join(F.transform(values, quote_if_needed), ",", "")
