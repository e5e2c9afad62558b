"""Compare fitted models and approximate results with brute-force references on the same data."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pytest import approx

from downrange.operators.likelihood import (
    ConvergenceError,
    fit_beta_binomial,
    fit_cox,
    fit_logistic,
)
from downrange.plans import loading, maturation, modelling
from tests.support import make_df, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def flights(data_dir):
    return (
        run_sql("flights", data_dir).to_pandas().sort_values(["config_id", "flight_no"])
    )


def search(objective, start, bounds=(-np.inf, np.inf)) -> np.ndarray:
    """Return the point that maximizes the objective, using pattern search with step halving."""
    directions = np.array(list(product([0, -1, 1], repeat=len(start))))
    point = np.array(start, dtype=float)
    step_size = 1.0
    while step_size > 1e-7:
        neighbours = np.clip(point + step_size * directions, *bounds)
        best_idx = np.argmax([objective(neighbour) for neighbour in neighbours])
        point = neighbours[best_idx]
        step_size = step_size if best_idx else step_size / 2
    return point


def fit_max_likelihood_prior(records: list[tuple[int, int]]) -> np.ndarray:
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(log_params):
        a, b = np.exp(log_params)
        return sum(
            k * (log_beta(s + a, n - s + b) - log_beta(a, b))
            for (s, n), k in counts.items()
        )

    counts = Counter(records)
    bounds = np.log([0.01, 1000])
    start = max(product(np.linspace(*bounds, 40), repeat=2), key=log_likelihood)
    return np.exp(search(log_likelihood, start, bounds))


def test_pooled_estimates(spark, data_dir, flights):
    vehicles = flights.groupby("config_id").succeeded.agg(["sum", "size"])
    a, b = fit_max_likelihood_prior(list(zip(vehicles["sum"], vehicles["size"])))
    result_df = maturation.pooled_reliability_estimates(spark, data_dir)
    assert collect_sorted_rows(
        result_df, "config_id", "successes", "flights", "estimate"
    ) == [
        (config_id, s, n, approx((s + a) / (n + a + b), abs=1e-5))
        for config_id, s, n in vehicles.itertuples()
    ]


@pytest.mark.parametrize(
    "records",
    [
        [(9, 10)] * 5,
        [(3, 3), (5, 5)],
        [(0, 4), (0, 1)],
        [(0, 6), (6, 6), (9, 9)],
        [(1, 2)],
        [(940_000, 1_000_000), (0, 1), (1, 1), (2, 5), (7, 7)],
    ],
    ids=["alike", "flawless", "hopeless", "split", "lone", "giant"],
)
def test_beta_binomial_prior_edge_cases(spark, records):
    a, b = fit_max_likelihood_prior(records)
    trials_df = make_df(spark, records, "successes bigint, trials bigint")
    alpha, beta = fit_beta_binomial(trials_df, 0.01, 1000)
    for s, n in records:
        assert (s + alpha) / (n + alpha + beta) == approx(
            (s + a) / (n + a + b), abs=1e-4
        )


def test_single_trials_give_uniform_prior(spark):
    trials_df = make_df(
        spark, [(1, 1), (0, 1), (1, 1)], "successes bigint, trials bigint"
    )
    assert fit_beta_binomial(trials_df, 0.01, 1000) == (1.0, 1.0)


def test_reliability_growth(spark, data_dir, flights):
    era = (flights.groupby("config_id").launch_year.transform("min") - 1990) / 10
    features = np.column_stack([era, np.ones(len(flights)), np.log(flights.flight_no)])
    sign = np.where(flights.succeeded, 1, -1)
    best_coefs = search(
        lambda coefs: -np.logaddexp(0, -sign * (features @ coefs)).sum(), [0, 0, 0]
    )
    assert collect_sorted_rows(
        maturation.reliability_growth_model(spark, data_dir)
    ) == [
        (term, approx(math.exp(coef), rel=1e-5), len(flights), flights.succeeded.sum())
        for term, coef in zip(["debut_era", "intercept", "log_flight_no"], best_coefs)
    ]


def test_maturity_hazard(spark, data_dir, flights):
    vehicles = run_sql("first_success_durations", data_dir).to_pandas()
    vehicles = vehicles.merge(flights[flights.flight_no == 1], on="config_id")
    prior_flight_counts = [
        ((flights.provider_id == debut.provider_id) & (flights.net < debut.net)).sum()
        for debut in vehicles.itertuples()
    ]
    features = np.column_stack(
        [(vehicles.launch_year - 1990) / 10, np.log1p(prior_flight_counts)]
    )
    durations = vehicles.duration.to_numpy()
    observed = vehicles.observed.to_numpy()
    at_risk = durations[None, :] >= durations[:, None]

    def log_likelihood(coefs):
        return (features @ coefs - np.log(at_risk @ np.exp(features @ coefs)))[
            observed
        ].sum()

    assert collect_sorted_rows(maturation.maturity_hazard_model(spark, data_dir)) == [
        (term, approx(math.exp(coef), rel=1e-5), len(vehicles), observed.sum())
        for term, coef in zip(
            ["debut_era", "provider_experience"], search(log_likelihood, [0, 0])
        )
    ]


@pytest.mark.parametrize(
    "cells",
    [
        [],
        [(1.0, 2.0, 1, 3), (2.0, 4.0, 2, 3)],
        [(1.0, 0.0, 5, 5), (1.0, 1.0, 5, 5)],
        [(1.0, 0.0, 2, 5), (1.0, 1.0, 5, 5)],
    ],
    ids=["empty", "collinear", "flawless", "separated"],
)
def test_fit_logistic_returns_none_without_finite_optimum(spark, cells):
    schema = "a double, b double, successes bigint, trials bigint"
    assert fit_logistic(make_df(spark, cells, schema), ["a", "b"]) is None


@pytest.mark.parametrize(
    "subjects",
    [
        [(0.0, 1, False), (1.0, 2, False)],
        [(0.3, 1, True), (0.3, 2, True), (0.3, 2, False)],
        [(3.1, 1, True), (3.0, 2, True), (2.9, 3, True)],
    ],
    ids=["no events", "constant", "monotone"],
)
def test_fit_cox_returns_none_without_finite_optimum(spark, subjects):
    schema = "a double, duration bigint, observed boolean"
    assert fit_cox(make_df(spark, subjects, schema), ["a"]) is None


def test_gap_quantile_rank_error_is_within_half_a_percent(spark, data_dir, flights):
    next_flight = flights.groupby("config_id").net.shift(-1)
    flights["gap"] = (next_flight - flights.net).dt.total_seconds() / 86_400
    groups = (
        flights.dropna(subset="gap").groupby(["decade", "outcome"]).gap.apply(sorted)
    )
    result = collect_sorted_rows(
        maturation.approx_flight_gap_quantiles(spark, data_dir)
    )
    assert [row[:3] for row in result] == [
        (*key, len(gaps)) for key, gaps in groups.items()
    ]
    for (_, _, n, *estimates), gaps in zip(result, groups):
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n) + 1, n)
            assert gaps[low - 1] - 1e-9 <= estimate <= gaps[high - 1] + 1e-9


def test_column_cardinality_is_within_five_percent(spark, data_dir):
    bronze = spark.read.parquet(f"{data_dir}/bronze_launches.parquet").toPandas()
    assert collect_sorted_rows(loading.approx_column_cardinality(spark, data_dir)) == [
        (
            name,
            len(bronze),
            bronze[name].isna().sum(),
            approx(bronze[name].nunique(), rel=0.05),
        )
        for name in sorted(bronze)
    ]


def test_audit_sample_represents_every_decade(spark, data_dir):
    launches = run_sql("silver_launches", data_dir).to_pandas()
    sample = modelling.stratified_audit_sample(spark, data_dir).toPandas()
    launches = launches.merge(sample, on="launch_id", how="left", validate="one_to_one")
    assert launches.draw_no.count() == len(sample)
    for _, stratum in launches.groupby(launches.net.dt.year // 10, dropna=False):
        is_sampled = stratum.draw_no.notna()
        sample_size = math.ceil(len(stratum) / 20)
        assert sorted(stratum.draw_no[is_sampled]) == list(range(1, sample_size + 1))
        assert stratum.weight.sum() == approx(len(stratum))
        for flag in (stratum.orbit_name.isna(), stratum.net.rank(pct=True) < 0.5):
            assert flag[is_sampled].mean() == approx(
                flag.mean(), abs=2.5 / math.sqrt(sample_size)
            )


def test_fit_raises_convergence_error_at_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr("downrange.operators.likelihood._MAX_PASSES", 1)
    trials_df = make_df(
        spark, [(9, 10, 1.0), (2, 7, 1.0)], "successes long, trials long, one double"
    )
    with pytest.raises(ConvergenceError):
        fit_logistic(trials_df, ["one"])
    with pytest.raises(ConvergenceError):
        fit_beta_binomial(trials_df, 0.01, 1000.0)
