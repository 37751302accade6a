"""Tests that validate preview, approximate and sampling queries against exact results."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from policymill.plans.cleaning import preview_clean_rows
from policymill.plans.dataset_sql import (
    CLEAN_PII,
    CLEAN_RAW,
    DOUBLE_COLUMNS,
    comma_join,
    build_change_log,
)
from policymill.plans.portfolio import approx_distinct_customers
from policymill.plans.quality import approx_value_quantiles, sample_repairs_for_review
from policymill.reports.exposure import estimate_renewing_customers
from policymill.reports.repairs import sample_repairs
from tests.support import collect_sorted_rows, run_sql


def test_preview_returns_twenty_clean_rows(spark, data_dir):
    preview = Counter(collect_sorted_rows(preview_clean_rows(spark, data_dir)))
    assert preview.total() == 20 and preview <= Counter(
        collect_sorted_rows(run_sql(CLEAN_PII, data_dir))
    )


def test_customer_estimates_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH renewals AS (
            SELECT ID, date_trunc('month', Date_last_renewal::DATE)::DATE AS month
            FROM ({CLEAN_RAW}) WHERE ID IS NOT NULL
        )
        SELECT own, count(*) FILTER (month = own), count(DISTINCT ID) FILTER (month = own), count(DISTINCT ID)
        FROM (SELECT DISTINCT month AS own FROM renewals) JOIN renewals ON month BETWEEN own - INTERVAL 11 MONTH AND own
        GROUP BY own"""
    estimates_df = approx_distinct_customers(spark, data_dir)
    for actual, expected in zip(
        collect_sorted_rows(estimates_df),
        collect_sorted_rows(run_sql(exact_sql, data_dir)),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - count) <= max(0.05 * count, 2)
            for estimate, count in zip(actual[2:], expected[2:])
        )


def test_high_cardinality_estimates_ignore_duplicates_order_and_partitioning(spark):
    renewals_df = spark.range(200_000, numPartitions=1).selectExpr(
        "id AS ID", "'2020-01-15' AS Date_last_renewal"
    )
    [baseline], [with_duplicates] = (
        collect_sorted_rows(estimate_renewing_customers(df))
        for df in (renewals_df, renewals_df.union(renewals_df).repartition(5))
    )
    assert baseline[2:] == with_duplicates[2:] and abs(baseline[2] - 200_000) <= 10_000


def test_quantile_estimates_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""
        SELECT name, Type_risk, list(value)
        FROM (UNPIVOT (SELECT Type_risk, {comma_join(DOUBLE_COLUMNS)} FROM ({CLEAN_RAW})) ON {comma_join(DOUBLE_COLUMNS)})
        WHERE isfinite(value) GROUP BY ALL"""
    values_by_group = {
        (name, risk): np.array(values)
        for name, risk, values in collect_sorted_rows(run_sql(exact_sql, data_dir))
    }
    actual = collect_sorted_rows(approx_value_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (*group, p) for group in values_by_group for p in (1, 25, 50, 75, 99)
    )
    for name, risk, percentile, count, estimate in actual:
        values, quantile = values_by_group[name, risk], percentile / 100
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_stratified_sample_returns_distinct_log_rows_from_every_group(spark, data_dir):
    columns = "column_name, rule, ID, Date_start_contract, old_value, new_value"
    log_rows = set(
        collect_sorted_rows(
            run_sql(
                f"SELECT {columns} FROM ({build_change_log('policies_raw')})", data_dir
            )
        )
    )
    group_sizes = Counter(row[:2] for row in log_rows)
    sample = collect_sorted_rows(sample_repairs_for_review(spark, data_dir))
    assert len(set(sample)) == len(sample) and all(
        row[:6] in log_rows and row[6] == group_sizes[row[:2]] for row in sample
    )
    assert Counter(row[:2] for row in sample) == {
        group: min(size, 25) for group, size in group_sizes.items()
    }


def test_sample_is_unbiased_by_duplicates_and_deterministic_per_seed(spark):
    select_exprs = (
        "id div 10 AS column_name",
        "'r' AS rule",
        "id % 10 AS old_value",
        "0 AS new_value",
    )
    entries_df = spark.range(4000).selectExpr(*select_exprs)
    log_df = entries_df.withColumn("copy", F.explode(F.sequence(F.lit(0), "old_value")))
    sample = collect_sorted_rows(sample_repairs(log_df, size=5, context=[]))
    assert all(
        160 <= count <= 240 for count in Counter(row[2] for row in sample).values()
    )
    assert (
        collect_sorted_rows(sample_repairs(log_df.repartition(3), size=5, context=[]))
        == sample
    )
    assert (
        collect_sorted_rows(sample_repairs(log_df, size=5, seed=1, context=[]))
        != sample
    )
