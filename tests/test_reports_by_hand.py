"""Test reports on small synthetic datasets against hand-computed results, covering ties, nulls and boundaries."""

from datetime import date

import pytest

from policymill.plans import history, portfolio, quality, star, steps
from policymill.reports.repairs import compute_loss_rate_by_source
from policymill.schema import FEED_SCHEMA, RAW_POLICY_SCHEMA
from tests.support import (
    PII_POLICY_SCHEMA,
    RUN_TIME,
    make_df,
    message,
    make_policy,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a built-in query on the given policy rows and feed messages."""

    def run_query(query, policies: list[dict], messages: tuple[dict, ...] = ()):
        make_df(spark, policies, RAW_POLICY_SCHEMA).write.parquet(
            str(tmp_path / "policies_raw.parquet")
        )
        make_df(spark, policies, PII_POLICY_SCHEMA).write.parquet(
            str(tmp_path / "policies_pii.parquet")
        )
        make_df(spark, list(messages), FEED_SCHEMA).write.parquet(
            str(tmp_path / "policy_feed.parquet")
        )
        return query(spark, str(tmp_path))

    return run_query


def year(
    last_renewal: str | None, next_renewal: str | None = None, **overrides
) -> dict:
    return make_policy(
        Date_last_renewal=last_renewal, Date_next_renewal=next_renewal, **overrides
    )


def test_earned_premium_is_prorated_daily_until_run_date(run):
    rows = [
        *[year("2024-02-20", "2024-03-11", Premium="200")] * 2,
        year("2024-03-01", "2024-04-01", Premium="inf"),
        year("2025-05-31", "2025-06-10", Premium="50", Type_risk=None),
        year("2025-06-01", "2026-06-01"),
        year("2024-03-05", "2024-03-05"),
        year("2024-03-05", None),
    ]
    assert collect_sorted_rows(run(portfolio.earned_premium_by_month, rows)) == [
        (date(2024, 2, 1), 3, 2, 20, pytest.approx(200)),
        (date(2024, 3, 1), 3, 3, 51, pytest.approx(200)),
        (date(2025, 5, 1), None, 1, 1, pytest.approx(5)),
    ]


def test_coverage_spells_merge_adjacent_or_nested_intervals_and_split_on_one_day_gap(
    run,
):
    rows = [
        year("2020-01-01", "2022-01-01"),
        *[year("2020-03-01", "2020-04-01")] * 2,
        year("2022-01-01", "2023-01-01"),
        year("2023-01-02", "2023-02-01"),
        year("2024-01-01", "2023-01-01"),
        year("2020-01-01", "2021-01-01", ID=None),
    ]
    assert collect_sorted_rows(run(portfolio.coverage_spells, rows)) == [
        (1, date(2020, 1, 1), date(2023, 1, 1), 4, None),
        (1, date(2023, 1, 2), date(2023, 2, 1), 1, 1),
    ]


def test_renewals_due_uses_latest_policy_year_and_inclusive_bounds(run):
    due_dates = ["2025-05-31", "2025-06-01", "2025-07-31", "2025-08-01"]
    rows = [
        *[
            year("2024-06-01", due_date, ID=key, Lapse=None)
            for key, due_date in enumerate(due_dates)
        ],
        year("2024-06-01", "2025-06-10", ID=4, Premium="900"),
        year("2024-06-01", "2025-06-20", ID=4, Premium="100"),
        year("2023-06-01", "2025-07-20", ID=4, Premium="999", Lapse=1),
        year("2024-06-01", "2025-06-10", ID=5),
        year("2024-06-01", None, ID=5, Lapse=1),
        year(None, "2025-06-10", ID=6),
    ]
    assert collect_sorted_rows(
        run(portfolio.renewals_due, rows)[
            "customer_id", "due_date", "Premium", "ZipCode"
        ]
    ) == [
        (1, date(2025, 6, 1), 400.5, "01234"),
        (2, date(2025, 7, 31), 400.5, "01234"),
        (4, date(2025, 6, 20), 900, "01234"),
    ]


def test_cube_distinguishes_null_values_from_subtotals(run):
    rows = [
        make_policy(Premium="100", Cost_claims_year="50"),
        make_policy(Type_risk=None, Premium="0", Cost_claims_year="25"),
    ]
    cube_df = run(portfolio.loss_ratio_cube, rows).where("grouped_by in ('---', '-R-')")
    assert collect_sorted_rows(
        cube_df["grouped_by", "Type_risk", "policy_rows", "loss_ratio"]
    ) == [
        ("---", None, 2, 0.75),
        ("-R-", None, 1, None),
        ("-R-", 3, 1, 0.5),
    ]


def test_forward_fill_uses_strictly_earlier_years_of_same_vehicle(run):
    rows = [
        year("2019-01-01", ID=1, Power="200"),
        year("2020-01-01", ID=2, Power="90"),
        year("2020-01-01", ID=3, Power="95"),
        year("2020-01-01", ID=4, Power=None),
        year("2021-01-01", ID=5, Power="NaN", Weight="0"),
        year("2022-01-01", ID=6, Power=None, Year_matriculation="2021"),
        year(None, ID=7, Power="inf"),
    ]
    filled = collect_sorted_rows(
        run(history.fill_vehicle_gaps, rows)["ID", "Power", "filled_cells"]
    )
    assert filled == [
        (1, 200, 0),
        (2, 90, 0),
        (3, 95, 0),
        (4, 200, 1),
        (5, 95, 2),
        (6, None, 0),
        (7, None, 0),
    ]


def test_vehicle_history_adds_version_for_each_change_including_reverts(run):
    powers = [
        (2018, None),
        (2019, "NaN"),
        (2020, None),
        (2020, "90"),
        (2021, "90"),
        (2022, None),
    ]
    versions_df = run(
        history.dim_vehicle_history,
        [year(f"{renewal_year}-01-01", Power=power) for renewal_year, power in powers],
    )
    assert collect_sorted_rows(
        versions_df["version_no", "valid_from", "valid_to", "Power"]
    ) == [
        (1, date(2018, 1, 1), date(2020, 1, 1), None),
        (2, date(2020, 1, 1), date(2022, 1, 1), 90),
        (3, date(2022, 1, 1), None, None),
    ]


def test_customer_attributes_use_latest_non_null_value_with_max_as_tiebreaker(run):
    rows = [
        year(None, Last_Name="Zed", ZipCode="11111", Area=0),
        year("2020-01-01", Last_Name="Abel", ZipCode=None, Area=1),
        *[
            year("2021-01-01", Last_Name=" ", ZipCode=None, Area=area)
            for area in (9, 10)
        ],
    ]
    assert collect_sorted_rows(
        run(history.current_customers, rows)["Last_Name", "ZipCode", "Area"]
    ) == [("Abel", "11111", "9")]


def test_feed_diff_reports_action_for_latest_message(run):
    stored_rows = [
        make_policy(Power="NaN"),
        make_policy(ID=2),
        make_policy(ID=2, Area=None),
        make_policy(ID=3),
    ]
    messages = (
        message(1, Power="nan", Premium="-400.5", Date_last_renewal="2022-03-15"),
        message(2, ID=2, SSN=None),
        message(3, ID=3),
        message(4, ID=3, is_deleted=True),
        message(5, 1, ID=4),
        message(6, 0, ID=4, is_deleted=True),
        message(7, ID=5, is_deleted=True),
    )
    diff_df = run(history.diff_feed_against_stored, stored_rows, messages)
    assert collect_sorted_rows(
        diff_df["ID", "message_id", "stored_rows", "action", "changed_columns"]
    ) == [
        (1, 1, 1, "unchanged", ""),
        (2, 2, 2, "update", "Area,SSN"),
        (3, 4, 1, "delete", ""),
        (4, 5, 0, "insert", ""),
        (5, 7, 0, "ignore", ""),
    ]


def test_duplicate_dimension_keys_inflate_joined_premiums(run):
    rows = [
        make_policy(Premium="10"),
        make_policy(Premium="20", Area=1),
        make_policy(ID=2, LicensePlateNumber="B", Premium="5", Length="100"),
        make_policy(ID=3, Date_start_contract=None),
    ]
    assert collect_sorted_rows(run(star.star_integrity_check, rows)) == [
        ("dim_customer", 3, 0, 2, 5, 1, 35, 65),
        ("dim_vehicle", 3, 1, 0, 2, 0, 35, 30),
    ]


def test_key_conflicts_list_differing_stored_columns(run):
    assert collect_sorted_rows(
        run(
            star.dimension_key_conflicts,
            [make_policy(), make_policy(Area=None, SSN="x", Power="110.7")],
        )
    ) == [
        ("dim_customer", 1, None, 2, "Area,SSN"),
        ("dim_vehicle", None, "AAA-0001", 2, ""),
    ]


def test_not_null_check_flags_values_nulled_by_cleaning(run):
    rows = [
        make_policy(),
        make_policy(ID=2, Date_start_contract="soon", LicensePlateNumber=" "),
        make_policy(ID=None),
    ]
    violations = collect_sorted_rows(
        run(steps.enforce_not_null, rows)["ID", "column_name"]
    )
    assert violations == [
        (None, "customer_id"),
        (2, "Date_start_contract"),
        (2, "vehicle_id"),
    ]


def test_rows_conflict_only_if_they_differ_after_cleaning(run):
    rows = [
        make_policy(),
        make_policy(Premium="400.5"),
        make_policy(ID=2),
        make_policy(ID=2),
        make_policy(ID=2, Premium=None),
    ]
    conflicts_df = run(quality.conflicting_policy_years, rows)
    assert collect_sorted_rows(
        conflicts_df["ID", "policy_rows", "differing_columns"]
    ) == [(2, 3, "Premium")]


def test_invalid_start_dates_and_placeholders_do_not_create_false_gaps(run):
    rows = [
        year("2017-03-15"),
        year("2018-03-15", Date_start_contract="none"),
        year("2019-03-15", Date_start_contract="1/1/1900"),
        year("2022-03-15"),
        year("9999-12-31"),
        year("1900-01-01"),
    ]
    assert collect_sorted_rows(
        run(quality.missing_policy_years, rows).drop("ID", "LicensePlateNumber")
    ) == [
        ("hole", date(2019, 3, 15), date(2022, 3, 15), 2),
        ("placeholder_date", None, date(1900, 1, 1), None),
        ("placeholder_date", None, date(9999, 12, 31), None),
    ]


def test_high_loss_rate_is_flagged_even_when_file_contains_most_records(spark):
    rows = [(0, "1,5"), (0, "1.5")] * 5000 + [
        (file, "1.5") for file in range(1, 11)
    ] * 10
    [drift] = compute_loss_rate_by_source(
        make_df(spark, rows, "file int, Premium string"), "file", RUN_TIME
    ).collect()
    assert (drift.file, drift.loss_rate, drift.others_rate) == (0, 0.5, 0)
    assert drift.excess == pytest.approx(9.95, abs=0.01)
