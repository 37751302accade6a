"""DataFrame helpers for working with columns and keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from policymill.functions.columns import column, isolate_codegen


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return `df`, or raise ValueError if any of `names` is missing. Case-sensitive; doesn't trigger a Spark job."""
    columns = df.columns
    missing = [name for name in names if name not in columns]
    if missing:
        raise ValueError(
            f"required columns {missing} are missing; the table has {columns}"
        )
    return df


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that exist as columns in `df`. Case-sensitive."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns whose data type is one of `types`."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def map_columns(
    df: DataFrame, names: Iterable[str], rule: Callable[[Column], Column]
) -> DataFrame:
    """Apply `rule` to each named column in a single projection. Missing columns are skipped."""
    replacements = {name: rule(column(name)) for name in existing_columns(df, names)}
    return df.withColumns(replacements) if replacements else df


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all named columns are non-null."""
    return reduce(and_, [column(name).isNotNull() for name in names])


def _is_stored(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "SubqueryAlias":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def select_once(
    df: DataFrame, *columns: str | Column, where: Column | None = None
) -> DataFrame:
    """Select `columns` without letting `where` or downstream filters re-evaluate their expressions.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, so a predicate on a
    cleaned column would parse the string once per reference. A single-row generator blocks this predicate pushdown.
    A plain table scan has no expressions to re-evaluate, so its filters are still pushed down.
    """
    if _is_stored(df):
        return (df if where is None else df.where(where)).select(*columns)
    if where is None:
        return df.select(F.inline(F.array(F.struct(*columns))))
    flagged_df = df.select(
        F.struct(*columns).alias("row"), isolate_codegen(where).alias("keep")
    )
    return flagged_df.select(F.inline(F.when(F.col("keep"), F.array("row"))))


def distinct_keys(df: DataFrame, key: str, keep_null: bool = False) -> DataFrame:
    """Return the distinct values of the `key` column, excluding null unless `keep_null` is set."""
    keys = require_columns(df, [key]).select(column(key))
    return (keys if keep_null else keys.where(all_not_null([key]))).distinct()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` per key. Partial aggregation keeps the shuffle small for hot keys."""
    value_columns = [column(name) for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_best")
    )
    return latest_df.select(*keys, "_best.*").select(*map(column, df.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
