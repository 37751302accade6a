"""Queries for raw data quality and the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from policymill.operators.audit import build_change_log
from policymill.operators.cleaning import standardize_dates
from policymill.operators.date_order import repair_swaps, find_day_month_swaps
from policymill.plans.dataset import RUN_TIME, clean_rows, load
from policymill.profiles import NUMBER_TYPES, WAREHOUSE_PROFILE
from policymill.reports import completeness, quality, repairs
from policymill.schema import DATE_COLUMNS, KEY, PII_COLUMNS, POLICY_COLUMNS
from policymill.sources.line_archive import read_archived_deliveries


def _build_raw_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_change_log(load(spark, data_dir, "policies_raw"), RUN_TIME)


def change_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged repairs and affected customers per column and rule."""
    return repairs.summarize_repair_log(
        _build_raw_change_log(spark, data_dir),
        load(spark, data_dir, "policies_raw").count(),
    )


def unlogged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that the audited profile sets to null without a change log entry."""
    return repairs.unlogged_removals(load(spark, data_dir, "policies_raw"))


def most_repaired_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 customers with the most values nulled during cleaning, for correction at the source."""
    return repairs.find_most_repaired_customers(
        _build_raw_change_log(spark, data_dir), load(spark, data_dir, "policies_raw")
    )


def frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unparsable values, as candidates for new null tokens or date formats."""
    return repairs.find_frequent_invalid_values(_build_raw_change_log(spark, data_dir))


def sample_repairs_for_review(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of repairs, stratified by column and rule, for manual review."""
    return repairs.sample_repairs(_build_raw_change_log(spark, data_dir), seed=seed)


def discover_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which policies_typed columns each profile treats as dates and how many values would be nulled."""
    return quality.preview_date_columns(load(spark, data_dir, "policies_typed"))


def compare_cleaning_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare which values the warehouse and audited profiles retain or set to null, per column."""
    return quality.compare_profiles(load(spark, data_dir, "policies_raw"), RUN_TIME)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: null counts before and after cleaning, distinct count and numeric range."""
    return quality.profile_columns(
        load(spark, data_dir, "policies_raw"), WAREHOUSE_PROFILE, RUN_TIME
    )


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each date column by format, including those that match no known format."""
    return quality.count_date_formats(
        load(spark, data_dir, "policies_raw"), DATE_COLUMNS, WAREHOUSE_PROFILE.spellings
    )


def suspect_day_month_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates likely misparsed as day-first, given that other dates in the same row are month-first."""
    return find_day_month_swaps(load(spark, data_dir, "policies_raw"), DATE_COLUMNS)


def repair_day_month_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize policies_raw dates to yyyy-MM-dd strings, parsing month-first in rows detected as using that order."""
    repaired_df = repair_swaps(
        load(spark, data_dir, "policies_raw").select(KEY, *DATE_COLUMNS), DATE_COLUMNS
    )
    return standardize_dates(repaired_df, DATE_COLUMNS, WAREHOUSE_PROFILE.spellings)


def conflicting_policy_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate policy years in policies_pii that have conflicting values."""
    cleaned_df = clean_rows(spark, data_dir, "policies_pii").select(
        *POLICY_COLUMNS, *PII_COLUMNS
    )
    return completeness.find_conflicting_policy_years(cleaned_df)


def missing_policy_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each contract's annual renewals in policies_pii, to request a backfill from the source."""
    return completeness.find_missing_policy_years(
        clean_rows(spark, data_dir, "policies_pii"), RUN_TIME
    )


def delivery_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered file's rate of values nulled during cleaning against the other files, per column."""
    records_df = read_archived_deliveries(
        load(spark, data_dir, "policy_csv_lines")
    ).records()
    return repairs.compute_loss_rate_by_source(
        records_df.withColumnRenamed("file", "file_id"), "file_id", RUN_TIME
    )


def cross_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned rows with cross-field inconsistencies that single-column rules cannot detect."""
    return quality.find_violations(
        clean_rows(spark, data_dir, "policies_raw"), quality.policy_consistency_checks()
    )


def premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned premiums that are outliers relative to the median for their risk type and year."""
    return quality.find_premium_outliers(clean_rows(spark, data_dir, "policies_raw"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each amount and measurement by risk type, to help set validation bounds."""
    double_columns = [name for name, dtype in NUMBER_TYPES.items() if dtype == "double"]
    cleaned_df = clean_rows(spark, data_dir, "policies_raw")
    return quality.estimate_quantiles(
        cleaned_df, double_columns, "Type_risk", percents=(1, 25, 50, 75, 99)
    )
