"""Reports on change log entries and unlogged removals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from policymill.functions.columns import column, isolate_codegen
from policymill.functions.dates import is_null_token
from policymill.functions.numbers import parse_number, safe_divide, total
from policymill.functions.text import is_white_space
from policymill.operators.audit import (
    REMOVAL_RULES,
    PARSE_FAILURE_RULES,
    build_change_log,
)
from policymill.operators.cleaning import find_date_columns
from policymill.operators.frames import columns_of_type, union_all
from policymill.operators.joins import join_lookup
from policymill.operators.ranking import top_n_per_group
from policymill.profiles import AUDITED_PROFILE
from policymill.schema import KEY, CONTRACT_START
from policymill.sources.scratch import materialize

_REPAIR_GROUP_COLUMNS = ["column_name", "rule"]


def summarize_repair_log(log_df: DataFrame, source_row_count: int) -> DataFrame:
    """Count log entries, distinct customers and distinct old values per column and rule, with the share of rows."""
    return (
        log_df.groupBy(*_REPAIR_GROUP_COLUMNS)
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct(KEY).alias("customers"),
            F.count_distinct("old_value").alias("distinct_values"),
        )
        .withColumn("row_share", F.try_divide("entries", F.lit(source_row_count)))
    )


def unlogged_removals(raw_df: DataFrame) -> DataFrame:
    """Count the strings that the audited profile nullifies without a log entry: null tokens, NaN and blanks."""
    date_columns = find_date_columns(raw_df.schema, AUDITED_PROFILE)
    removal_structs = []
    for name in columns_of_type(raw_df, StringType):
        text = column(name)
        if name in date_columns:
            cause = "null_token"
            is_unlogged = is_null_token(text)
        elif name not in AUDITED_PROFILE.number_types:
            cause, is_unlogged = "blank", is_white_space(text)
        elif AUDITED_PROFILE.number_types[name] == "double":
            cause = "nan"
            is_unlogged = F.isnan(parse_number(text, "double"))
        else:
            continue
        old_value = isolate_codegen(F.when(is_unlogged, text))
        labels = F.lit(name).alias("column_name"), F.lit(cause).alias("cause")
        removal_structs.append(F.struct(*labels, old_value.alias("old_value")))
    return (
        raw_df.select(F.inline(F.array(*removal_structs)))
        .where(F.col("old_value").isNotNull())
        .groupBy("column_name", "old_value", "cause")
        .agg(F.count("*").alias("cells"))
    )


def find_most_repaired_customers(
    log_df: DataFrame, raw_df: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` customers by number of removed values, with their raw row count and most affected column."""
    order_by = [F.desc("removed_values"), KEY]
    removals_df = (
        log_df.where(F.col(KEY).isNotNull() & F.col("rule").isin(*REMOVAL_RULES))
        .groupBy(KEY, "column_name")
        .count()
        .groupBy(KEY)
        .agg(
            F.sum("count").alias("removed_values"),
            F.min_by("column_name", F.struct(-F.col("count"), "column_name")).alias(
                "worst_column"
            ),
        )
    )
    top_customers_df = top_n_per_group(
        removals_df.orderBy(*order_by).limit(top_n), top_n, order_by, []
    )
    return (
        raw_df.select(KEY)
        .join(F.broadcast(top_customers_df), KEY)
        .groupBy(*top_customers_df.columns)
        .agg(F.count("*").alias("policy_rows"))
        .select(KEY, "place", "removed_values", "policy_rows", "worst_column")
    )


def find_frequent_invalid_values(
    log_df: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find unparseable values that account for at least `min_share` of all parse failures.

    Parse failures are rare and have low cardinality, so exact counts are as cheap as a sketch.
    """
    parse_failures_df = log_df.where(F.col("rule").isin(*PARSE_FAILURE_RULES))
    counts_df = materialize(
        parse_failures_df.groupBy("column_name", "old_value").agg(
            F.count("*").alias("estimated_cells")
        )
    )
    total_failures = counts_df.agg(total("estimated_cells")).first()[0]
    frequent_df = counts_df.where(
        F.col("estimated_cells") / max(total_failures, 1) >= min_share
    )
    return frequent_df.withColumn(
        "total_bad_cells", F.lit(total_failures).cast("bigint")
    )


def sample_repairs(
    log_df: DataFrame,
    size: int = 25,
    seed: int = 42,
    context: Sequence[str] = (KEY, CONTRACT_START),
) -> DataFrame:
    """Uniformly sample up to `size` distinct log entries per column and rule, with the group size in `group_entries`.

    Rows are ranked by a seeded hash of their content, so the sample is independent of row order and partitioning.
    """
    detail_columns = [*context, "old_value", "new_value"]
    entries_df = log_df.select(*_REPAIR_GROUP_COLUMNS, *detail_columns).distinct()
    # xxhash64 skips nulls, so include null flags to distinguish (null, 'x') from ('x', null).
    row_hash = F.xxhash64(
        F.lit(seed),
        *_REPAIR_GROUP_COLUMNS,
        *detail_columns,
        *[F.col(name).isNull() for name in detail_columns]
    )
    group_sizes_df = entries_df.groupBy(*_REPAIR_GROUP_COLUMNS).agg(
        F.count("*").alias("group_entries")
    )
    return (
        top_n_per_group(
            entries_df, size, [row_hash, *detail_columns], _REPAIR_GROUP_COLUMNS
        )
        .drop("place")
        .join(group_sizes_df, _REPAIR_GROUP_COLUMNS)
    )


def reconcile_value_counts(
    raw_df: DataFrame, cleaned_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Reconcile each column's non-null counts before and after cleaning against the logged removals."""

    def count_non_nulls(df: DataFrame, output_column: str) -> DataFrame:
        counts_df = df.agg(
            *[F.count(column(name)).alias(name) for name in raw_df.columns]
        )
        return counts_df.unpivot([], None, "column_name", output_column)

    log_counts_df = log_df.groupBy("column_name").agg(
        F.count_if(F.col("rule") == "date_standardized").alias("rewritten_dates"),
        F.count_if(F.col("rule").isin(*REMOVAL_RULES)).alias("logged_removals"),
    )
    metrics_df = union_all(
        [
            count_non_nulls(raw_df, "raw_values"),
            count_non_nulls(cleaned_df, "clean_values"),
            log_counts_df,
        ]
    )
    totals_df = metrics_df.groupBy("column_name").agg(
        *[total(name).alias(name) for name in metrics_df.columns[1:]]
    )
    unlogged_count = (
        F.col("raw_values") - F.col("clean_values") - F.col("logged_removals")
    )
    return totals_df.withColumn("unlogged_removals", unlogged_count)


def compute_loss_rate_by_source(
    raw_df: DataFrame, source_column: str, run_time: datetime
) -> DataFrame:
    """For each source and column with removed values, compare `loss_rate` with that of other sources (`others_rate`).

    `excess` is the two-proportion z-score, or null if there are no other sources. A score above about 4 is unlikely
    to be due to chance and suggests that the source has changed its format.
    """
    log_df = build_change_log(raw_df, run_time, context=[source_column]).where(
        F.col("rule").isin(*REMOVAL_RULES)
    )
    removals_df = materialize(
        log_df.groupBy(source_column, "column_name").agg(
            F.count("*").alias("removed_values")
        )
    )
    source_counts_df = materialize(
        raw_df.groupBy(source_column).agg(F.count("*").alias("records"))
    )
    total_records = max(source_counts_df.agg(total("records")).first()[0], 1)
    column_totals_df = removals_df.groupBy("column_name").agg(
        F.sum("removed_values").alias("all_removed")
    )

    other_records = total_records - F.col("records")
    pooled_rate = F.col("all_removed") / total_records
    loss_rate = safe_divide("removed_values", "records")
    others_rate = F.try_divide(
        F.col("all_removed") - F.col("removed_values"), other_records
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / F.col("records") + F.try_divide(F.lit(1), other_records))
    )
    z_score = F.try_divide(loss_rate - others_rate, F.sqrt(variance))
    metrics = {"loss_rate": loss_rate, "others_rate": others_rate, "excess": z_score}
    joined_df = join_lookup(
        join_lookup(removals_df, source_counts_df, [source_column]),
        column_totals_df,
        ["column_name"],
    )
    return joined_df.withColumns(metrics).select(
        source_column, "column_name", "records", "removed_values", *metrics
    )
