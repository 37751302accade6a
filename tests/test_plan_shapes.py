"""Check the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from policymill.jobs.cleaning import build_warehouse_rows
from policymill.operators.audit import build_change_log
from policymill.operators.cleaning import clean
from policymill.operators.partitioning import rebalance_for_write
from policymill.operators.ranking import top_n_per_group
from policymill.operators.star import customer_rows, fact_rows
from policymill.plans.cleaning import standardize_dates
from policymill.plans.dataset import load
from policymill.profiles import WAREHOUSE_PROFILE
from policymill.reports.exposure import coverage_spells
from policymill.session import sql_settings
from policymill.sources.tables import replace_table
from tests.support import RUN_TIME, get_physical_plan

ROW_WISE_JOBS = {
    "clean": lambda raw, identities: build_warehouse_rows(
        identities.attach(raw), RUN_TIME
    ),
    "log": lambda raw, identities: build_change_log(raw, RUN_TIME),
    "facts": lambda raw, identities: fact_rows(
        build_warehouse_rows(raw, RUN_TIME), RUN_TIME
    ),
}


@pytest.fixture
def raw(spark, data_dir):
    with sql_settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        },
    ):
        yield load(spark, data_dir, "policies_pii")


@pytest.mark.parametrize("job", ROW_WISE_JOBS)
def test_row_wise_jobs_scan_once_without_shuffles_or_python_udfs(raw, identities, job):
    plan = get_physical_plan(ROW_WISE_JOBS[job](raw, identities))
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python", plan)


@pytest.mark.parametrize("job", ROW_WISE_JOBS)
def test_codegen_methods_stay_within_jit_size_limit(spark, raw, identities, job):
    stages = (
        ROW_WISE_JOBS[job](raw, identities)._jdf.queryExecution().debug().codegenToSeq()
    )
    assert stages.size() == 1 and 0 < stages.apply(0)._3().maxMethodCodeSize() <= 8000


def test_fact_validation_does_not_reparse_values(raw):
    cleaned_df = build_warehouse_rows(raw, RUN_TIME)
    validated_df = fact_rows(cleaned_df, RUN_TIME).where("Premium > 5")
    cast_counts = [
        get_physical_plan(df).count("try_cast(Premium#")
        for df in (cleaned_df, validated_df)
    ]
    assert cast_counts[0] == cast_counts[1] > 0


def test_reports_prune_columns_and_push_down_key_filters(raw):
    plan = get_physical_plan(coverage_spells(clean(raw, WAREHOUSE_PROFILE, RUN_TIME)))
    assert (
        "ReadSchema: struct<ID:bigint,Date_last_renewal:string,Date_next_renewal:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(ID)]" in get_physical_plan(
        customer_rows(build_warehouse_rows(raw, RUN_TIME), RUN_TIME)
    )


@pytest.mark.parametrize("rows", [10, 10**10])
def test_tables_of_any_size_are_rebalanced_for_writing(spark, rows):
    assert "REBALANCE_PARTITIONS_BY_COL" in get_physical_plan(
        rebalance_for_write(spark.range(rows), ["id"])
    )


def test_small_input_adds_no_extra_shuffle(spark, data_root):
    assert "Exchange" not in get_physical_plan(
        standardize_dates(spark, str(data_root / "sf0.1"))
    )


def test_fact_filter_is_pushed_down_to_stored_clean_table(raw, workspace):
    stored_df = replace_table(
        build_warehouse_rows(raw.limit(5), RUN_TIME), workspace.table("clean")
    )
    assert "EqualTo(ID,7)" in get_physical_plan(
        fact_rows(stored_df, RUN_TIME).where("customer_id = 7")
    )


def test_top_n_applies_partial_limit_before_shuffle(raw):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(top_n_per_group(raw, 20, ["ID"], ["Area"])),
    )
