"""Reports on raw data quality and the impact of cleaning."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

from policymill.functions.columns import column, isolate_codegen
from policymill.functions.dates import is_null_token, parse_date, detect_date_format
from policymill.functions.numbers import finite, total
from policymill.operators.cleaning import (
    TEMPORAL_TYPES,
    clean,
    date_reader,
    find_date_columns,
)
from policymill.operators.frames import columns_of_type, select_once
from policymill.operators.joins import broadcast_if_small, join_lookup
from policymill.operators.ranking import compute_lower_medians
from policymill.profiles import AUDITED_PROFILE, WAREHOUSE_PROFILE, CleaningProfile
from policymill.schema import KEY, NEXT_RENEWAL, LAST_RENEWAL, CONTRACT_START


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate the table in a single pass and return one row of metrics for each of `columns`."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[expr.alias(label) for label, expr in build_metrics(name).items()],
        )
        for name in columns
    ]
    return df.agg(F.array(*metric_structs).alias("rows")).select(F.inline("rows"))


def _group_by_column_name(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group by `column_name`, adding a null placeholder row per column so every group exists even for empty input."""
    placeholders_df = df.sparkSession.tvf.explode(F.lit(list(columns))).toDF(
        "column_name"
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True).groupBy(
        "column_name"
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, total row count and non-null count."""
    dtypes = dict(df.dtypes)
    return _aggregate_per_column(
        df,
        list(dtypes),
        lambda name: {
            "ordinal": F.lit(list(dtypes).index(name) + 1),
            "data_type": F.lit(dtypes[name]),
            "total_rows": F.count("*"),
            "filled_rows": F.count(column(name)),
        },
    )


def preview_date_columns(df: DataFrame) -> DataFrame:
    """Report which columns each profile detects as dates and how many values the warehouse profile would nullify."""
    warehouse_date_columns, audited_date_columns = (
        find_date_columns(df.schema, profile)
        for profile in (WAREHOUSE_PROFILE, AUDITED_PROFILE)
    )
    parseable_columns = columns_of_type(df, StringType, *TEMPORAL_TYPES)

    def build_metrics(name: str) -> dict[str, Column]:
        parsed_date = (
            date_reader(name, df.schema[name].dataType, WAREHOUSE_PROFILE.spellings)
            if name in parseable_columns
            else F.lit(None)
        )
        return {
            "by_warehouse": F.lit(name in warehouse_date_columns),
            "by_audited": F.lit(name in audited_date_columns),
            "filled_values": F.count(column(name)),
            "date_values": F.count(parsed_date),
        }

    lost_values = F.when(
        F.col("by_warehouse"), F.col("filled_values") - F.col("date_values")
    ).otherwise(0)
    return _aggregate_per_column(df, df.columns, build_metrics).withColumn(
        "lost_values", lost_values
    )


def compare_profiles(raw_df: DataFrame, run_time: datetime) -> DataFrame:
    """Count the values in each string column that remain non-null under both profiles, only one, or neither."""
    string_columns = columns_of_type(raw_df, StringType)
    strings_df = raw_df.select(*map(column, string_columns))
    # Cleaning skips struct columns, so structs preserve the raw row during the first pass
    # and its non-null flags during the second. This avoids a join to align the results.
    warehouse_df = clean(
        strings_df.withColumn("_raw", F.struct("*")),
        WAREHOUSE_PROFILE,
        run_time,
        typed_dates=True,
    )
    non_null_flags = F.struct(
        *[column(name).isNotNull().alias(name) for name in string_columns]
    )
    audited_df = clean(
        select_once(warehouse_df, "_raw.*", non_null_flags.alias("_kept")),
        AUDITED_PROFILE,
        run_time,
        typed_dates=True,
    )
    outcomes = [
        isolate_codegen(
            2 * F.col("_kept")[name].cast("int") + column(name).isNotNull().cast("int")
        ).alias(name)
        for name in string_columns
    ]
    labels = {
        0b11: "both_filled",
        0b10: "only_warehouse",
        0b01: "only_audited",
        0b00: "both_null",
    }
    outcomes_df = audited_df.select(*outcomes).unpivot(
        [], None, "column_name", "outcome"
    )
    return _group_by_column_name(outcomes_df, string_columns).agg(
        *[
            F.count_if(F.col("outcome") == outcome).alias(label)
            for outcome, label in labels.items()
        ]
    )


def profile_columns(
    raw_df: DataFrame, profile: CleaningProfile, run_time: datetime
) -> DataFrame:
    """Compute each column's null counts before and after cleaning, exact distinct count, and numeric statistics.

    The min, max and mean use the finite values of the profile's numeric columns and of floating-point columns.
    Counts are pre-aggregated by value, so distinct values are shuffled rather than individual rows.
    """
    was_null = F.struct(*[column(name).isNull().alias(name) for name in raw_df.columns])
    cleaned_df = clean(raw_df.withColumn("_was_null", was_null), profile, run_time)
    int_columns = columns_of_type(cleaned_df, IntegralType)
    float_columns = columns_of_type(cleaned_df, DoubleType, FloatType)

    def build_value_struct(name: str) -> Column:
        target_type = (
            "bigint"
            if name in int_columns
            else "double" if name in float_columns else "string"
        )
        typed_fields = [
            (column(name) if dtype == target_type else F.lit(None))
            .cast(dtype)
            .alias(f"as_{dtype}")
            for dtype in ("bigint", "double", "string")
        ]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col("_was_null")[name].alias("was_null"),
            *typed_fields,
        )

    is_measure = F.col("column_name").isin([*profile.number_types, *float_columns])
    numeric_value = F.when(
        is_measure, finite(F.coalesce("as_double", F.col("as_bigint").cast("double")))
    )
    is_null = (
        F.col("as_bigint").isNull()
        & F.col("as_double").isNull()
        & F.col("as_string").isNull()
    )
    frequency = F.col("cells")
    value_counts_df = (
        cleaned_df.select(F.inline(F.array(*map(build_value_struct, raw_df.columns))))
        .groupBy("column_name", "as_bigint", "as_double", "as_string")
        .agg(F.count("*").alias("cells"), F.count_if("was_null").alias("raw_nulls"))
    )
    return _group_by_column_name(value_counts_df, raw_df.columns).agg(
        total(frequency).alias("total_rows"),
        total("raw_nulls").alias("raw_nulls"),
        total(F.when(is_null, frequency)).alias("clean_nulls"),
        F.count_if(~is_null).alias("distinct_values"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        (
            F.sum(numeric_value * frequency)
            / F.sum(F.when(numeric_value.isNotNull(), frequency))
        ).alias("mean_value"),
    )


def count_date_formats(
    raw_df: DataFrame, columns: Sequence[str], date_formats: Sequence[str]
) -> DataFrame:
    """Count each column's values by date format (or 'null', 'token' or 'unmatched'), with their date range.

    Date columns have low cardinality, so identical strings are grouped first and parsed only once.
    """
    text = F.col("text")
    fallback_label = (
        F.when(text.isNull(), "null")
        .when(is_null_token(text), "token")
        .otherwise("unmatched")
    )
    return (
        raw_df.unpivot([], [column(name) for name in columns], "column_name", "text")
        .groupBy("column_name", "text")
        .count()
        .transform(select_once, "*", parse_date(text, date_formats).alias("day"))
        .withColumn(
            "spelling",
            F.coalesce(
                isolate_codegen(detect_date_format(text, date_formats)), fallback_label
            ),
        )
        .groupBy("column_name", "spelling")
        .agg(
            F.sum("count").alias("cells"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )


def policy_consistency_checks() -> dict[str, Column]:
    """Return cross-field consistency checks for cleaned policy rows. Each condition is true on a violation."""
    cost = F.col("Cost_claims_year")
    return {
        "renewal_before_start": F.col(LAST_RENEWAL) < F.col(CONTRACT_START),
        "next_not_after_last": F.col(NEXT_RENEWAL) <= F.col(LAST_RENEWAL),
        "licence_before_birth": F.col("Date_driving_licence") < F.col("Date_birth"),
        "lapse_date_without_lapse": F.col("Date_lapse").isNotNull()
        & (F.col("Lapse") == 0),
        "cost_without_claim": (cost > 0)
        & ~F.isnan(cost)
        & (F.col("N_claims_year") == 0),
        "in_force_above_max": F.col("Policies_in_force") > F.col("Max_policies"),
    }


def find_violations(cleaned_df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and failed check. A check fails if its condition is true; null passes."""
    failed_checks = F.array(
        *[F.when(condition, name) for name, condition in checks.items()]
    )
    date_columns = [
        F.col(name).cast("date").alias(name) for name in (CONTRACT_START, LAST_RENEWAL)
    ]
    return cleaned_df.select(
        KEY, *date_columns, F.explode(failed_checks).alias("check_name")
    ).where(F.col("check_name").isNotNull())


def find_premium_outliers(cleaned_df: DataFrame, factor: float = 4.0) -> DataFrame:
    """Find premiums above `median * factor` or below `median / factor`, using exact medians per risk type and year."""
    premium = F.col("Premium")
    median = F.col("median")
    group_keys = ["Type_risk", "renewal_year"]
    premiums_df = (
        select_once(
            cleaned_df,
            KEY,
            F.col(LAST_RENEWAL).cast("date").alias(LAST_RENEWAL),
            "Type_risk",
            "Premium",
        )
        .where(finite(premium).isNotNull())
        .withColumn("renewal_year", F.year(LAST_RENEWAL))
    )
    direction = F.when(premium > median * factor, "high").when(
        premium < median / factor, "low"
    )
    return (
        join_lookup(
            premiums_df,
            broadcast_if_small(
                compute_lower_medians(premiums_df, "Premium", group_keys)
            ),
            group_keys,
            "inner",
        )
        .select(
            KEY,
            LAST_RENEWAL,
            "Type_risk",
            "Premium",
            median.alias("median_premium"),
            direction.alias("direction"),
        )
        .where(F.col("direction").isNotNull())
    )


def estimate_quantiles(
    cleaned_df: DataFrame,
    columns: Sequence[str],
    group_by: str,
    percents: Sequence[int],
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate percentiles of the finite values per column and group, with relative rank error up to 1/`accuracy`."""
    probabilities = [percent / 100 for percent in percents]
    values_df = cleaned_df.select(
        group_by, *[finite(column(name)).cast("double").alias(name) for name in columns]
    )
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("value_count"),
            F.percentile_approx(column(name), probabilities, accuracy).alias(
                "estimates"
            ),
        )
        for name in columns
    ]
    return (
        values_df.groupBy(group_by)
        .agg(F.array(*summaries).alias("summaries"))
        .select(group_by, F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("percent", F.get(F.lit(list(percents)), "position"))
        .select("column_name", group_by, "percent", "value_count", "estimate")
    )
