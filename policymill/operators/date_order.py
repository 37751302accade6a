"""Resolve ambiguous day-first or month-first dates using the other dates in the same row.

Cleaning parses each value independently and defaults to day-first. However, if a row has an unambiguous
month-first date and no unambiguous day-first date, all of its dates are probably month-first.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from policymill.functions.columns import column
from policymill.operators.cleaning import date_reader
from policymill.schema import KEY

_DATE_FORMATS_BY_ORDER = {"day": ("D/M/Y", "D-M-Y"), "month": ("M/D/Y", "M-D-Y")}


def _with_candidate_dates(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return raw_df.withColumns(
        {
            f"_{order}_first_{name}": date_reader(name, StringType(), formats)
            for name in columns
            for order, formats in _DATE_FORMATS_BY_ORDER.items()
        }
    )


def _candidate_date(order: str, name: str) -> Column:
    return column(f"_{order}_first_{name}")


def _is_month_first(columns: Sequence[str]) -> Column:
    def has_unambiguous_date(order: str, other_order: str) -> Column:
        return reduce(
            or_,
            [
                _candidate_date(order, name).isNotNull()
                & _candidate_date(other_order, name).isNull()
                for name in columns
            ],
        )

    return has_unambiguous_date("month", "day") & ~has_unambiguous_date("day", "month")


def find_day_month_swaps(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return date strings that cleaning would probably misparse, each with its `stored_date` and `suggested_date`."""
    # Only a second field above 12 identifies a date as month-first, so filter on that to avoid parsing other rows.
    may_be_month_first = reduce(
        or_,
        [column(name).rlike(r"^\d\d?[/-](?:1[3-9]|[23]\d)[/-]") for name in columns],
    )
    candidates = [
        F.struct(
            F.lit(name).alias("column_name"),
            column(name).alias("raw_value"),
            _candidate_date("day", name).alias("stored_date"),
            _candidate_date("month", name).alias("suggested_date"),
        )
        for name in columns
    ]
    return (
        _with_candidate_dates(raw_df.where(may_be_month_first), columns)
        .select(KEY, F.inline(F.when(_is_month_first(columns), F.array(*candidates))))
        .where(F.col("stored_date") != F.col("suggested_date"))
    )


def repair_swaps(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rewrite the dates flagged by `find_day_month_swaps` as yyyy-MM-dd strings.

    Adds `swapped_cells`, the number of dates repaired in each row. Must run before cleaning.
    """
    is_month_first = _is_month_first(columns)
    repairs = {
        name: F.when(
            is_month_first
            & (_candidate_date("day", name) != _candidate_date("month", name)),
            _candidate_date("month", name),
        )
        for name in columns
    }
    swap_count = sum(repair.isNotNull().cast("int") for repair in repairs.values())
    repaired_columns = {
        name: F.coalesce(repair.cast("string"), column(name))
        for name, repair in repairs.items()
    }
    return (
        _with_candidate_dates(raw_df, columns)
        .withColumns({**repaired_columns, "swapped_cells": swap_count})
        .select(*map(column, raw_df.columns), "swapped_cells")
    )
