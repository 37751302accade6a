"""Reports on conflicting duplicates and gaps in each contract's policy years."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policymill.functions.columns import concat_matching_names, has_multiple_values
from policymill.operators.frames import all_not_null, select_once
from policymill.profiles import DAYS_PER_YEAR
from policymill.schema import KEY, PLATE, POLICY_YEAR_KEY, LAST_RENEWAL

_PLACEHOLDER_YEAR = 1900


def find_conflicting_policy_years(cleaned_df: DataFrame) -> DataFrame:
    """Find duplicate policy year keys with conflicting values, and list the columns that differ.

    Exact duplicates are not conflicts. The fact table counts the premium of every conflicting row.
    """
    differing_columns = concat_matching_names(
        {
            name: has_multiple_values(name)
            for name in cleaned_df.columns
            if name not in POLICY_YEAR_KEY
        }
    )
    return (
        select_once(cleaned_df, "*", where=all_not_null(POLICY_YEAR_KEY))
        .groupBy(*POLICY_YEAR_KEY)
        .agg(
            F.count("*").alias("policy_rows"),
            differing_columns.alias("differing_columns"),
        )
        .where(F.col("differing_columns") != "")
    )


def find_missing_policy_years(cleaned_df: DataFrame, run_time: datetime) -> DataFrame:
    """Find gaps in the annual renewals per ID and plate, with the surrounding renewal dates and `missing_years`.

    Renewal dates in or before 1900, or after the year following `run_time`, are placeholders for unknown dates. They
    are excluded from gap detection and reported separately in `renewal_after` with `finding` 'placeholder_date'.
    Rows are deduplicated by ID, plate and date, so window partition size is bounded by the number of distinct dates.
    """
    renewals_df = select_once(
        cleaned_df, *POLICY_YEAR_KEY, where=all_not_null(POLICY_YEAR_KEY)
    ).distinct()
    is_valid_date = F.year(LAST_RENEWAL).between(
        _PLACEHOLDER_YEAR + 1, run_time.year + 1
    )
    prev_renewal = F.when(
        is_valid_date,
        F.lag(LAST_RENEWAL).over(
            Window.partitionBy(KEY, PLATE, is_valid_date).orderBy(LAST_RENEWAL)
        ),
    )
    return renewals_df.select(
        KEY,
        PLATE,
        F.when(is_valid_date, "hole").otherwise("placeholder_date").alias("finding"),
        prev_renewal.alias("renewal_before"),
        F.col(LAST_RENEWAL).alias("renewal_after"),
        (
            F.round(F.datediff(LAST_RENEWAL, prev_renewal) / DAYS_PER_YEAR).cast("int")
            - 1
        ).alias("missing_years"),
    ).where((F.col("missing_years") > 0) | (F.col("finding") != "hole"))
