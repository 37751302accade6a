"""Clean numeric columns using a user-defined rule table instead of a profile."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.functions.columns import column
from policymill.functions.numbers import finite
from policymill.operators.cleaning import (
    negative_to_abs,
    negative_to_null,
    read_numbers,
    zero_to_null,
)
from policymill.operators.frames import map_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ColumnRule:
    """The cleaning rule for one numeric column. `on_negative` is "abs", "null" or "keep"; the bounds are inclusive."""

    whole_only: bool = False
    on_negative: str = "keep"
    zero_is_missing: bool = False
    min_value: float | None = None
    max_value: float | None = None


def load_rules(
    rule_table: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, ColumnRule], DataFrame]:
    """Return a rule for each of `columns`, and the rows of the rule table that match none of them.

    The table has `column_name` and the fields of `ColumnRule`. A column with no matching row gets the default rule.
    """
    is_applicable = F.col("column_name").isin(*columns)
    rows = rule_table.where(is_applicable).take(len(columns) + 1)
    rules = {
        row.column_name: ColumnRule(*[row[field.name] for field in fields(ColumnRule)])
        for row in rows
    }
    if len(rules) < len(rows):
        raise ValueError("the rule table has several rules for one column")
    return {name: rules.get(name, ColumnRule()) for name in columns}, rule_table.where(
        ~is_applicable
    )


def _out_of_bounds_to_null(number: Column, rule: ColumnRule) -> Column:
    is_out_of_bounds = (number < F.lit(rule.min_value)) | (
        number > F.lit(rule.max_value)
    )
    return F.when(is_out_of_bounds, None).otherwise(number)


def apply_rules(df: DataFrame, rules: Mapping[str, ColumnRule]) -> DataFrame:
    """Convert each column in `rules` to a finite double, then apply its sign, zero and range rules in that order."""
    rules = {name: rule for name, rule in rules.items() if name in df.columns}
    return (
        df.transform(
            read_numbers,
            {
                name: "bigint" if rule.whole_only else "double"
                for name, rule in rules.items()
            },
        )
        .transform(map_columns, rules, lambda number: finite(number.cast("double")))
        .transform(
            negative_to_abs,
            [name for name, rule in rules.items() if rule.on_negative == "abs"],
        )
        .transform(
            negative_to_null,
            [name for name, rule in rules.items() if rule.on_negative == "null"],
        )
        .transform(
            zero_to_null, [name for name, rule in rules.items() if rule.zero_is_missing]
        )
        .withColumns(
            {
                name: _out_of_bounds_to_null(column(name), rule)
                for name, rule in rules.items()
            }
        )
    )


def apply_rule_table(
    df: DataFrame, rule_table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Clean `columns` using the current rules in `rule_table`, and log a warning for each skipped rule."""
    rules, unmatched_df = load_rules(
        rule_table, [name for name in columns if name in df.columns]
    )
    for rule in unmatched_df.select("column_name").toLocalIterator():
        log.warning("skipped the rule for %r: no such number column", rule.column_name)
    return apply_rules(df, rules)
