"""Evaluate the models on held-out policy years and on small datasets with known results."""

import itertools
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from policymill.models import NotConvergedError, policy_models, regression
from policymill.models.anomalies import score_anomalies
from policymill.models.regression import fit_linear
from policymill.models.segments import SEGMENT_COLUMNS, segment_vehicles
from policymill.models.tariff import (
    RATING_FACTORS,
    solve_balanced_frequencies,
    fit_tariff,
)
from policymill.operators.cleaning import clean
from policymill.operators.star import vehicle_rows
from policymill.plans import models
from policymill.plans.dataset import load
from policymill.plans.dataset_sql import CLEAN_RAW
from policymill.plans.star_sql import LOAD_DIM_VEHICLE
from policymill.profiles import WAREHOUSE_PROFILE
from policymill.schema import RAW_POLICY_SCHEMA
from tests.support import (
    RUN_TIME,
    assert_same_table,
    make_df,
    make_policy,
    collect_sorted_rows,
    run_sql,
)

CUTOFF = date(2024, 1, 1)


@pytest.fixture(scope="module")
def data_dir(request, data_root):
    """Default to sf0.01, since the smallest dataset has too few rows for accuracy checks."""
    return str(data_root / (request.config.getoption("--dataset", None) or "sf0.01"))


def clean_policies(raw_df):
    return clean(raw_df, WAREHOUSE_PROFILE, RUN_TIME, typed_dates=True)


def compute_roc_auc(is_positive: pd.Series, score: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (score.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def validate_scored_rows(scored_df, data_dir, label, condition) -> pd.DataFrame:
    """Assert that exactly the expected rows were scored and all scores are finite, then return the rows."""
    table = scored_df.toArrow()
    expected_sql = f"SELECT ID, Date_last_renewal::DATE AS Date_last_renewal, {label} FROM ({CLEAN_RAW}) WHERE {condition}"
    assert_same_table(table.select([0, 1, 2]), run_sql(expected_sql, data_dir))
    rows = table.to_pandas()
    assert np.isfinite(rows.iloc[:, 3]).all()
    return rows


def held_out(rows: pd.DataFrame) -> pd.DataFrame:
    return rows[rows.Date_last_renewal.fillna(date.min) >= CUTOFF]


def test_lapse_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    condition = "Lapse IN (0, 1) AND Date_last_renewal >= '2024'"
    rows = validate_scored_rows(
        models.lapse_model(spark, data_dir), data_dir, "Lapse", condition
    )
    assert rows.lapse_probability.between(0, 1).all()
    assert compute_roc_auc(rows.Lapse == 1, rows.lapse_probability) >= 0.65
    assert abs(rows.lapse_probability.mean() - rows.Lapse.mean()) <= 0.03


def test_claim_frequency_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    condition = "N_claims_year IS NOT NULL AND Date_last_renewal >= '2024'"
    rows = validate_scored_rows(
        models.claim_frequency_model(spark, data_dir),
        data_dir,
        "N_claims_year",
        condition,
    )
    assert (rows.expected_claims >= 0).all()
    assert compute_roc_auc(rows.N_claims_year > 0, rows.expected_claims) >= 0.60
    assert rows.expected_claims.sum() == pytest.approx(
        rows.N_claims_year.sum(), rel=0.2
    )


def test_claim_severity_model_outperforms_geometric_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    cost_expr = "Cost_claims_year / N_claims_year"
    condition = (
        "N_claims_year > 0 AND Cost_claims_year > 0 AND isfinite(Cost_claims_year)"
    )
    scored_df = models.claim_severity_model(spark, data_dir)
    rows = validate_scored_rows(
        scored_df,
        data_dir,
        f"{cost_expr} AS cost_per_claim",
        f"{condition} AND Date_last_renewal >= '2024'",
    )
    training_sql = (
        f"FROM ({CLEAN_RAW}) WHERE {condition} AND Date_last_renewal < '2024'"
    )
    [(mean_log,)] = collect_sorted_rows(
        run_sql(f"SELECT avg(ln({cost_expr})) {training_sql}", data_dir)
    )
    actual = np.log(rows.cost_per_claim)
    assert ((np.log(rows.typical_cost) - actual) ** 2).mean() <= 0.97 * (
        (mean_log - actual) ** 2
    ).mean()


def test_premium_model_median_error_is_within_ten_percent(spark, data_dir):
    premium_expr = "if(isfinite(Premium), Premium, NULL) AS Premium"
    rows = validate_scored_rows(
        models.premium_model(spark, data_dir), data_dir, premium_expr, "true"
    )
    assert (rows.predicted_premium > 0).all()
    holdout = held_out(rows[rows.Premium > 0])
    assert (
        (holdout.predicted_premium / holdout.Premium - 1).abs() <= 0.1
    ).mean() >= 0.5


def test_length_imputation_is_accurate_and_fills_only_nulls(spark, data_dir):
    length_expr = "if(Length < 100, Length, NULL) AS Length"
    rows = validate_scored_rows(
        models.impute_vehicle_length(spark, data_dir), data_dir, length_expr, "true"
    )
    assert rows.predicted_length.between(0, 100, inclusive="neither").all()
    assert rows.filled_length.equals(rows.Length.fillna(rows.predicted_length))
    holdout = held_out(rows)
    assert (holdout.predicted_length - holdout.Length).abs().mean() <= 0.2


def test_holdout_rows_do_not_leak_into_training(spark):
    train_rows = [
        make_policy(Power=str(60 + n), Premium=str(200 + 3 * n + n % 7))
        for n in range(40)
    ]
    holdout_rows = [
        make_policy(ID=2, Date_last_renewal="01/01/2024", Power="900", Premium="1")
    ] * 40
    train_only_df = policy_models.premium_scores(
        clean_policies(make_df(spark, train_rows)), CUTOFF
    )
    combined_df = policy_models.premium_scores(
        clean_policies(make_df(spark, train_rows + holdout_rows)), CUTOFF
    )
    assert_same_table(combined_df.where("ID = 1"), train_only_df)


@pytest.mark.parametrize(
    "past",
    [[], [make_policy()], [make_policy(Lapse=n % 2, Area=n % 2) for n in range(4)]],
    ids=len,
)
def test_scores_row_with_null_features_given_little_or_no_training_data(spark, past):
    holdout_row = {"Date_last_renewal": "01/02/2024", "Lapse": 0}
    [row] = policy_models.lapse_scores(
        clean_policies(make_df(spark, [*past, holdout_row])), CUTOFF
    ).collect()
    assert 0 <= row.lapse_probability <= 1


def test_large_claim_counts_and_premiums_are_not_clipped(spark):
    train_rows = [
        make_policy(Premium=str(20_000 + 500 * n), N_claims_year=str(40 + n))
        for n in range(40)
    ]
    holdout_rows = [
        make_policy(Date_last_renewal="01/01/2024", Premium=premium)
        for premium in ("22000", "38000")
    ]
    scored_df = policy_models.claim_frequency_scores(
        clean_policies(make_df(spark, train_rows + holdout_rows)), CUTOFF
    )
    assert sorted(row.expected_claims for row in scored_df.collect()) == pytest.approx(
        [44, 76], rel=0.02
    )


def test_fit_raises_when_not_converged(spark, data_dir):
    with pytest.raises(NotConvergedError):
        solve_balanced_frequencies(
            np.eye(2), np.array([10.0, 10]), np.array([1.0, 900]), max_steps=2
        )
    with pytest.raises(NotConvergedError):
        segment_vehicles(
            vehicle_rows(
                clean_policies(load(spark, data_dir, "policies_pii")), RUN_TIME
            ),
            max_steps=1,
        )


def test_robust_fit_recovers_line_despite_outliers_and_nulls(spark):
    points = (
        [(float(x), 2.0 * x + 5) for x in range(200)]
        + [(3.0, 400.0), (5.0, 400.0)]
        + [(None, 50.0)] * 10
    )
    df = make_df(spark, points, "x double, y double")
    model = fit_linear(df, F.col("y"), ["x"], "gaussian", default=0.0, robust=True)
    predicted = dict(df.select("x", model.prediction()).collect())
    assert [predicted[10.0], predicted[150.0], predicted[None]] == pytest.approx(
        [25, 305, 50], abs=1
    )


def test_tariff_balances_every_level_and_is_multiplicative(spark, data_dir):
    table = models.fit_claim_tariff(spark, data_dir).toArrow()
    expected_sql = f"""
        SELECT Type_risk, Area, Second_driver, Payment, count(*) AS policy_rows, sum(N_claims_year)::BIGINT AS claims
        FROM ({CLEAN_RAW})
        WHERE N_claims_year IS NOT NULL AND Type_risk IN (1, 2, 3, 4)
          AND Area IN (0, 1) AND Second_driver IN (0, 1) AND Payment IN (0, 1)
        GROUP BY ALL"""
    assert_same_table(
        table.drop_columns("fitted_frequency"), run_sql(expected_sql, data_dir)
    )

    cells = table.to_pandas()
    expected_frequencies = pd.Series(1.0, cells.index)
    for factor in list(RATING_FACTORS) * 100:
        fitted_claims = (
            (expected_frequencies * cells.policy_rows)
            .groupby(cells[factor])
            .transform("sum")
        )
        expected_frequencies *= (
            cells.groupby(factor).claims.transform("sum") / fitted_claims
        )
    assert list(cells.fitted_frequency) == pytest.approx(
        list(expected_frequencies), rel=1e-6
    )


def test_tariff_converges_to_boundary_solution():
    design_matrix = np.array([[1, 0, 1, 0], [1, 0, 0, 1], [0, 1, 0, 1]], float)
    fitted = solve_balanced_frequencies(
        design_matrix, exposure=np.array([10.0, 10, 10]), claims=np.array([2.0, 0, 5])
    )
    assert list(fitted) == pytest.approx([0.2, 0, 0.5], rel=1e-8, abs=0)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.sampled_from(list(itertools.product(*RATING_FACTORS.values()))),
        st.tuples(st.integers(1, 10**6), st.sampled_from([0, 0, 1, 2, 50, 10**5])),
        min_size=1,
    )
)
def test_tariff_balances_sparse_tables(cells):
    levels = [
        (axis, level)
        for axis, values in enumerate(RATING_FACTORS.values())
        for level in values
    ]
    design_matrix = np.array(
        [[codes[axis] == level for axis, level in levels] for codes in cells], float
    )
    exposure, claims = np.array(list(cells.values()), float).T
    fitted = solve_balanced_frequencies(design_matrix, exposure, claims)
    assert list(design_matrix.T @ (fitted * exposure)) == pytest.approx(
        list(design_matrix.T @ claims), rel=1e-6, abs=0
    )


def test_tariff_is_empty_without_valid_rows(spark):
    assert fit_tariff(
        clean_policies(
            make_df(
                spark, [make_policy(Type_risk=9), make_policy(N_claims_year="many")]
            )
        )
    ).isEmpty()


def test_segments_are_compact_and_non_empty(spark, data_dir):
    table = models.vehicle_segments(spark, data_dir).toArrow()
    all_positive = " AND ".join(f"{name} > 0" for name in SEGMENT_COLUMNS)
    expected_sql = f"SELECT vehicle_id, {', '.join(SEGMENT_COLUMNS)} FROM ({LOAD_DIM_VEHICLE}) WHERE {all_positive}"
    assert_same_table(table.drop_columns("segment"), run_sql(expected_sql, data_dir))

    rows = table.to_pandas()
    points = np.log(rows[list(SEGMENT_COLUMNS)].astype(float))
    points = (points - points.mean()) / points.std(ddof=0)
    distances = (
        (points.values[:, None] - points.groupby(rows.segment).mean().values) ** 2
    ).sum(axis=2)
    assert sorted(set(rows.segment)) == list(range(8))
    assert distances[rows.index, rows.segment].sum() <= 0.15 * (points.values**2).sum()
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.95
    assert rows.groupby(list(SEGMENT_COLUMNS)).segment.nunique().max() == 1


@pytest.mark.parametrize(
    ("powers", "segments"),
    [(["0"], []), (["90", "90.5"], [0, 0]), (["50", "200"], [0, 1])],
)
def test_segmentation_handles_fewer_vehicles_than_segments(spark, powers, segments):
    vehicles_df = vehicle_rows(
        clean_policies(make_df(spark, [make_policy(Power=power) for power in powers])),
        RUN_TIME,
    )
    assert [
        row.segment for row in segment_vehicles(vehicles_df).orderBy("Power").collect()
    ] == segments


def test_injected_anomalies_are_flagged_with_reason(spark, data_dir):
    injected_rows = [
        make_policy(ID=-1, Power="200", Cylinder_capacity="900"),
        make_policy(ID=-2, Type_risk=1),
        make_policy(ID=-3, Date_birth="21/05/2003", Date_driving_licence="14/09/1975"),
        make_policy(ID=-4),
        {"ID": -5},
        make_policy(ID=-6, Power="0"),
        make_policy(ID=-7, Cylinder_capacity="0"),
    ]
    raw_df = load(spark, data_dir, "policies_raw").union(
        make_df(spark, injected_rows, RAW_POLICY_SCHEMA)
    )
    scores = score_anomalies(clean_policies(raw_df)).toArrow().to_pandas()
    actual = scores[scores.ID < 0].set_index("ID").sort_index(ascending=False)

    assert len(scores) == raw_df.count() and all(
        map(math.isfinite, scores.anomaly_score)
    )
    assert list(actual.is_anomalous) == [True, True, True, False, False, True, True]
    assert list(actual.reason.loc[-6:]) == [
        "Power of 0 vs Cylinder_capacity",
        "Cylinder_capacity of 0 vs Power",
    ]
    assert (actual.reason[-1], actual.reason[-3]) == (
        "Power vs Cylinder_capacity",
        "age vs years_licensed",
    )
    assert (actual.anomaly_score[-5], actual.reason[-5]) == (0, None)
    assert scores.is_anomalous.mean() < 0.03


def assert_trains_in_blocks(spark, monkeypatch, score_fn, fits: int) -> None:
    """Assert that each fit uses every row of a single-partition input, with at most 100 feature values per task."""
    partitions_by_fit = []
    original_fit = GeneralizedLinearRegression.fit

    def fit_spy(estimator, train_df):
        size_aggs = F.count("*").alias("rows"), F.sum(
            F.size(vector_to_array("features"))
        ).alias("values")
        partitions_by_fit.append(
            train_df.groupBy(F.spark_partition_id()).agg(*size_aggs).collect()
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GeneralizedLinearRegression, "fit", fit_spy)
    monkeypatch.setattr(regression, "_VALUES_PER_TASK", 100)
    train_rows = [
        make_policy(
            Power=str(60 + n),
            Premium=str(200 + n),
            Lapse=n % 2,
            N_claims_year=str(n % 3),
            Length=f"4.{n % 7}",
        )
        for n in range(400)
    ]
    score_fn(clean_policies(make_df(spark, train_rows).coalesce(1)), CUTOFF)
    assert [
        sum(partition.rows for partition in partitions)
        for partitions in partitions_by_fit
    ] == [len(train_rows)] * fits
    assert (
        max(
            partition.values
            for partitions in partitions_by_fit
            for partition in partitions
        )
        <= 100
    )


def test_premium_model_trains_on_bounded_partitions(spark, monkeypatch):
    assert_trains_in_blocks(spark, monkeypatch, policy_models.premium_scores, fits=2)


def test_lapse_model_trains_on_bounded_partitions(spark, monkeypatch):
    assert_trains_in_blocks(spark, monkeypatch, policy_models.lapse_scores, fits=1)


def test_claim_frequency_model_trains_on_bounded_partitions(spark, monkeypatch):
    assert_trains_in_blocks(
        spark, monkeypatch, policy_models.claim_frequency_scores, fits=1
    )


def test_length_model_trains_on_bounded_partitions(spark, monkeypatch):
    assert_trains_in_blocks(spark, monkeypatch, policy_models.impute_lengths, fits=2)
