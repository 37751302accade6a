"""Helpers for building wide projections and aggregations."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def first_matching_label(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the label of the first (condition, label) pair whose condition is true, or null if none match."""
    (condition, label), *rest = cases
    result = F.when(condition, label)
    for condition, label in rest:
        result = result.when(condition, label)
    return result


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or '' if none match."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )


def has_multiple_values(name: str) -> Column:
    """Aggregate function: check whether a column has multiple distinct values in the group, including null."""
    value = column(name)
    return (F.min(value) != F.max(value)) | F.count(value).between(1, F.count("*") - 1)


def isolate_codegen(value: Column) -> Column:
    """Return `value` unchanged, but force Spark to generate a separate Java method for it.

    Twenty parsers in one projection produce a method too large for the JVM's JIT compiler, which halves
    throughput. Repeating the expression triggers subexpression elimination, which evaluates it once in its own method.
    """
    return F.greatest(value, value)
