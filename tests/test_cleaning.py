"""Cell-level tests for the warehouse and audited cleaning profiles and the change log."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from policymill.jobs.cleaning import build_warehouse_rows
from policymill.operators.audit import REMOVAL_RULES, build_change_log
from policymill.operators.cleaning import clean
from policymill.operators.column_rules import apply_rule_table
from policymill.operators.lineage import with_lineage
from policymill.operators.masking import MaskingConfig, mask_columns
from policymill.plans.dataset import load
from policymill.profiles import AUDITED_PROFILE, WAREHOUSE_PROFILE
from policymill.reports.repairs import unlogged_removals
from policymill.schema import RAW_POLICY_SCHEMA
from tests.support import RUN_TIME, assert_same_table, make_df, collect_sorted_rows

# column, raw value, expected with WAREHOUSE_PROFILE, expected with AUDITED_PROFILE, logged rules
CELL_CLEANING_CASES = [
    ("Date_lapse", "03/04/2015", "2015-04-03", "2015-04-03", ["date_standardized"]),
    ("Date_lapse", "12/25/2015", "2015-12-25", "2015-12-25", ["date_standardized"]),
    ("Date_lapse", "5/1/2015", "2015-01-05", "2015-01-05", ["date_standardized"]),
    ("Date_lapse", "2015-01-05", "2015-01-05", "2015-01-05", []),
    ("Date_lapse", "12-25-2015", "2015-12-25", None, ["date_unparsable"]),
    ("Date_lapse", "25 December 2015", "2015-12-25", None, ["date_unparsable"]),
    ("Date_lapse", "31/02/2015", None, None, ["date_unparsable"]),
    ("Date_lapse", "  ", None, None, ["date_unparsable"]),
    ("Date_lapse", "NaT", None, None, []),
    ("Date_birth", "1915-06-02", "1915-06-02", "1915-06-02", []),
    ("Date_birth", "2009-06-01", "2009-06-01", "2009-06-01", []),
    ("Date_birth", "1915-06-01", None, None, ["age_unrealistic"]),
    ("Date_birth", "02/06/2009", None, None, ["age_unrealistic", "date_standardized"]),
    ("Date_birth", "junk", None, None, ["birth_date_invalid", "date_unparsable"]),
    ("Premium", "-250.5", 250.5, None, ["negative_removed"]),
    ("Premium", "12,50", None, None, ["numeric_invalid"]),
    ("Premium", "", None, None, ["numeric_invalid"]),
    ("Premium", "NaN", "NaN", None, []),
    ("Premium", "inf", float("inf"), float("inf"), []),
    ("Power", "-90", None, None, ["negative_removed"]),
    ("Power", "0", 0.0, 0.0, []),
    ("Weight", "0", None, 0.0, []),
    ("Cylinder_capacity", "1598.0", None, None, ["numeric_invalid"]),
    ("Max_policies", " +5 ", 5, 5, []),
    ("Max_products", None, None, None, []),
    ("Year_matriculation", "1900", 1900, 1900, []),
    ("Year_matriculation", "2025", 2025, 2025, []),
    ("Year_matriculation", "2026", None, None, ["year_out_of_range"]),
    ("Year_matriculation", "-5", None, None, ["year_out_of_range"]),
    ("Year_matriculation", "old", None, None, ["year_invalid"]),
    ("Type_fuel", "  ", None, None, []),
    ("Type_fuel", "\t\xa0", "\t\xa0", None, []),
    ("Type_fuel", " D ", " D ", " D ", []),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    """Return (warehouse value, audited value, logged rules) for each case in CELL_CLEANING_CASES."""
    raw_df = make_df(
        spark,
        [
            {"ID": case_id, name: value}
            for case_id, (name, value, *_) in enumerate(CELL_CLEANING_CASES)
        ],
        RAW_POLICY_SCHEMA,
    )
    rows_by_profile = [
        collect_sorted_rows(clean(raw_df, profile, RUN_TIME))
        for profile in (WAREHOUSE_PROFILE, AUDITED_PROFILE)
    ]
    log_rows = collect_sorted_rows(
        build_change_log(raw_df, RUN_TIME).select("ID", "rule")
    )
    return [
        (
            *[
                rows[case_id][RAW_POLICY_SCHEMA.names.index(name)]
                for rows in rows_by_profile
            ],
            [rule for row_id, rule in log_rows if row_id == case_id],
        )
        for case_id, (name, *_) in enumerate(CELL_CLEANING_CASES)
    ]


@pytest.mark.parametrize(
    "number",
    range(len(CELL_CLEANING_CASES)),
    ids=[f"{name}={value!r}" for name, value, *_ in CELL_CLEANING_CASES],
)
def test_cleaned_values_and_logged_rules_match_expected(outcomes, number):
    assert outcomes[number] == CELL_CLEANING_CASES[number][2:]


@pytest.mark.parametrize(
    "profile", [WAREHOUSE_PROFILE, AUDITED_PROFILE], ids=["warehouse", "audited"]
)
def test_cleaning_is_idempotent(spark, data_dir, profile):
    cleaned = build_warehouse_rows(
        load(spark, data_dir, "policies_pii"), RUN_TIME, profile
    ).toArrow()
    assert_same_table(
        build_warehouse_rows(spark.createDataFrame(cleaned), RUN_TIME, profile), cleaned
    )


def test_every_removed_value_is_either_logged_or_reported_as_unlogged(spark, data_dir):
    raw_df = load(spark, data_dir, "policies_raw")
    before = raw_df.toArrow()
    after = clean(raw_df, AUDITED_PROFILE, RUN_TIME).toArrow()
    removed_counts = Counter(
        {
            name: after[name].null_count - before[name].null_count
            for name in raw_df.columns
        }
    )
    logged_df = (
        build_change_log(raw_df, RUN_TIME)
        .where(F.col("rule").isin(*REMOVAL_RULES))
        .groupBy("column_name")
        .count()
    )
    unlogged_df = unlogged_removals(raw_df).groupBy("column_name").sum("cells")
    assert (
        Counter(dict(logged_df.collect())) + Counter(dict(unlogged_df.collect()))
        == removed_counts
    )


def test_change_log_applies_rules_to_typed_values_after_casting(spark):
    rows = [(1, date(2020, 1, 1), 12.7), (2, None, -3.5), (3, None, float("inf"))]
    rows += [(4, None, float("nan")), (5, None, -0.5)]
    log_df = build_change_log(
        make_df(spark, rows, "ID int, Date_birth date, Seniority double"), RUN_TIME
    )
    assert collect_sorted_rows(
        log_df.select("ID", "rule", "old_value", "age_years")
    ) == [
        (1, "age_unrealistic", "2020-01-01", Decimal("5.4")),
        (2, "negative_removed", "-3.5", None),
        (3, "numeric_invalid", "Infinity", None),
    ]


def test_columns_without_rules_are_unchanged(spark):
    df = make_df(spark, [("-5", 0)], "premium string, `odd.name` int")
    assert collect_sorted_rows(clean(df, WAREHOUSE_PROFILE, RUN_TIME)) == [("-5", 0)]
    assert build_change_log(df, RUN_TIME).isEmpty()


def test_columns_can_be_excluded_from_date_parsing(spark):
    df = make_df(
        spark, [("clerk", "1/2/2020")], "updated_by string, `quote.date` string"
    )
    assert collect_sorted_rows(clean(df, WAREHOUSE_PROFILE, RUN_TIME)) == [
        (None, "2020-02-01")
    ]
    assert collect_sorted_rows(
        clean(df, WAREHOUSE_PROFILE, RUN_TIME, not_dates=["updated_by"])
    ) == [("clerk", "2020-02-01")]


def test_clean_applies_custom_profile(spark):
    profile = replace(
        WAREHOUSE_PROFILE,
        spellings=("M/D/Y",),
        number_types={"Mileage": "int"},
        min_age=18,
    )
    df = make_df(
        spark,
        [("03/04/2007", "-1"), ("03/04/2008", "7")],
        "Date_birth string, Mileage string",
    )
    assert collect_sorted_rows(clean(df, profile, RUN_TIME)) == [
        (None, 7),
        ("2007-03-04", None),
    ]


def test_lineage_uses_utc_and_preserves_existing_last_modified(spark):
    local_run_time = datetime(2025, 5, 31, 23, tzinfo=timezone(timedelta(hours=-2)))
    lineage_values = ("2025-06-01 01:00:00", "2025-06-01-v1-DQ-Spark-NoMask")
    assert collect_sorted_rows(
        with_lineage(make_df(spark, [(1,)], "ID int"), local_run_time)
    ) == [(1, *lineage_values, lineage_values[0])]
    assert collect_sorted_rows(
        with_lineage(make_df(spark, [(None,)], "Last_Modified string"), local_run_time)
    ) == [(None, *lineage_values)]


def test_masking_hashes_and_drops_configured_columns(spark):
    # The license plate, SSN and salt are dummy values.
    df = make_df(
        spark, [("ABC-1234", "900-00-0001"), (None, None)], "plate string, SSN string"
    )
    assert mask_columns(df) is df
    masked_df = mask_columns(
        df, MaskingConfig("pepper", hashed=("plate",), dropped=("SSN",))
    )
    assert collect_sorted_rows(masked_df) == [(None,), ("fed3aa17309d63a6",)]
    assert "pepper" not in repr(MaskingConfig("pepper"))
    with pytest.raises(ValueError, match="ssn"):
        mask_columns(df, MaskingConfig("pepper", dropped=("ssn",)))


def test_rule_table_logs_skipped_rules_and_rejects_conflicts(spark, caplog):
    schema = "column_name string, whole_only boolean, on_negative string, zero_is_missing boolean, "
    schema += "min_value double, max_value double"
    rules_df = make_df(
        spark,
        [("a", True, "abs", True, 2.0, None), ("A", False, "keep", False, None, None)],
        schema,
    )
    df = make_df(
        spark, [("-2", "-2"), ("1", "inf"), ("2.5", "2.5")], "a string, b string"
    )
    assert set(collect_sorted_rows(apply_rule_table(df, rules_df, ["a", "b"]))) == {
        (2.0, -2.0),
        (None, None),
        (None, 2.5),
    }
    assert "skipped the rule for 'A'" in caplog.text
    with pytest.raises(ValueError, match="several rules"):
        apply_rule_table(df, rules_df.union(rules_df), ["a", "b"])
