"""Tests for maturation, survival and cadence curves against hand-calculated values."""

import pytest
from pytest import approx

from downrange.analysis import market, maturation
from tests.support import create_flights_df, make_df, collect_sorted_rows

STATUSES_BY_VEHICLE = {
    "1": [3],
    "2": [4, 9, 7, 3],
    "3": [4, 4],
    "4": [4, 7, 3],
    "5": [2],
}


@pytest.fixture(scope="module")
def flights(spark):
    return create_flights_df(spark, STATUSES_BY_VEHICLE)


@pytest.fixture(scope="module")
def cohort(spark):
    return make_df(
        spark, [(config_id,) for config_id in STATUSES_BY_VEHICLE], "config_id string"
    )


def test_maturation_curve_computes_wilson_interval_per_flight(flights):
    curve_df = maturation.maturation_curve(flights).where("config_id in ('1', '2')")
    assert collect_sorted_rows(
        curve_df, "config_id", "flight_no", "successes", "band_low", "band_high"
    ) == [
        ("1", 1, 1, approx(0.206549, abs=1e-6), 1.0),
        ("2", 1, 0, 0.0, approx(0.793451, abs=1e-6)),
        ("2", 2, 1, approx(0.094531, abs=1e-6), approx(0.905469, abs=1e-6)),
        ("2", 3, 1, approx(0.061492, abs=1e-6), approx(0.792340, abs=1e-6)),
        ("2", 4, 2, approx(0.150039, abs=1e-6), approx(0.849961, abs=1e-6)),
    ]


def test_vehicles_without_a_success_are_censored(flights, cohort):
    assert collect_sorted_rows(maturation.survival_curve(flights, cohort)) == [
        (0, 5, 0, 1, 1.0),
        (1, 4, 1, 0, 0.75),
        (2, 3, 1, 1, approx(0.5)),
        (3, 1, 1, 0, 0.0),
    ]


def test_survival_curve_supports_nth_success_as_event(flights, cohort):
    curve_df = maturation.survival_curve(flights, cohort, successes=2)
    assert collect_sorted_rows(curve_df, "duration", "events", "survival") == [
        *((duration, 0, 1.0) for duration in range(4)),
        (4, 1, 0.0),
    ]


def test_focus_vehicle_is_configurable(flights):
    assert collect_sorted_rows(maturation.focus_vs_field(flights, "2")) == [
        (1, "2", 0.0, 3, 2, 0.0),
        (2, "2", 0.5, 2, 1, 0.0),
        (3, "2", 1 / 3, 1, 1, 1 / 3),
        (4, "2", 0.5, 0, 1, None),
    ]
    assert maturation.focus_vs_field(flights).isEmpty()


def test_cadence_zero_fills_quarters_without_flights(spark):
    flights_df = create_flights_df(spark, {"1": [3, *[2] * 200, 3, 4]})
    cadence_df = market.launch_cadence(
        flights_df, ["config_id"], "quarter", include_coarse=True, trailing=2
    )
    counts = collect_sorted_rows(
        cadence_df, "period_start", "flights", "trailing_flights"
    )
    assert [(start.month, *rest) for start, *rest in counts] == [
        (1, 1, 1),
        (4, 0, 1),
        (7, 2, 2),
    ]
