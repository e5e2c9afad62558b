"""Maximum-likelihood estimation using Newton's method.

Each iteration is one Spark aggregation that returns the log-likelihood, its gradient and its
information matrix, so the collected result is small regardless of data size. The input is read
once per iteration, so pass a materialized DataFrame or a stored table.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
)

from downrange.functions.statistics import digamma, log_gamma, trigamma
from downrange.operators.survival import at_risk_sum
from downrange.session import materialize

# A fit that has not converged after this many passes raises instead of returning a result.
_MAX_PASSES = 500
# Newton's method converges quadratically, so the error after a step this size is about its square.
_STEP_TOLERANCE = 1e-6
# Below this fraction of the log-likelihood, differences and curvature are floating-point noise.
_RELATIVE_TOLERANCE = 1e-11


class ConvergenceError(RuntimeError):
    """Raised when a fit neither converges nor establishes that no optimum exists."""


class _Evaluation(NamedTuple):
    value: float
    gradient: np.ndarray
    information: np.ndarray


def fit_logistic(df: DataFrame, terms: Sequence[str]) -> list[float] | None:
    """Fit an unpenalized logistic regression of `successes` out of `trials`.

    Return the coefficients, or None if there is no unique finite optimum, as with collinear terms
    or separated outcomes.
    """
    successes = col("successes")
    trials = col("trials")
    eta = col("eta")
    p_success = 1 / (1 + exp(-eta))
    p_failure = 1 / (1 + exp(eta))
    residual = successes * p_failure - (trials - successes) * p_success
    softplus = greatest(eta, lit(0.0)) + log1p(exp(-F.abs(eta)))
    agg_exprs = _sums(
        successes * eta - trials * softplus,
        [residual * col(term) for term in terms],
        [
            [trials * p_success * p_failure * col(a) * col(b) for b in terms]
            for a in terms
        ],
    )

    def evaluate(params: np.ndarray) -> _Evaluation:
        return _evaluate(
            df.withColumn("eta", _linear_predictor(terms, params)), agg_exprs
        )

    return _maximize(evaluate, np.zeros(len(terms)))


def fit_cox(subjects: DataFrame, terms: Sequence[str]) -> list[float] | None:
    """Fit a Cox proportional-hazards model, using Breslow's method for ties.

    `subjects` follows the schema in `operators.survival`. Return the coefficients, or None if
    there is no unique finite optimum.
    """
    risk = exp("eta")
    event = col("observed").cast("double")
    events = col("events")
    moments = {
        "risk": risk,
        **{f"risk_{a}": risk * col(a) for a in terms},
        **{f"risk_{a}_{b}": risk * col(a) * col(b) for a in terms for b in terms},
    }
    duration_aggs = [
        F.sum(event).alias("events"),
        *(F.sum(event * col(name)).alias(f"event_{name}") for name in ("eta", *terms)),
        *(F.sum(value).alias(name) for name, value in moments.items()),
    ]
    risk_set_sums = {name: at_risk_sum(name) for name in moments}

    def weighted_mean(*factors: str) -> Column:
        return try_divide("_".join(["risk", *factors]), "risk")

    agg_exprs = _sums(
        col("event_eta") - events * coalesce(log("risk"), lit(math.nan)),
        [col(f"event_{term}") - events * weighted_mean(term) for term in terms],
        [
            [
                events * (weighted_mean(a, b) - weighted_mean(a) * weighted_mean(b))
                for b in terms
            ]
            for a in terms
        ],
    )

    def evaluate(params: np.ndarray) -> _Evaluation:
        scored = subjects.withColumn("eta", _linear_predictor(terms, params))
        risk_sets = (
            scored.groupBy("duration").agg(*duration_aggs).withColumns(risk_set_sums)
        )
        return _evaluate(risk_sets.where(events > 0), agg_exprs)

    return _maximize(evaluate, np.zeros(len(terms)))


def fit_beta_binomial(df: DataFrame, lower: float, upper: float) -> tuple[float, float]:
    """Return the maximum-likelihood alpha and beta within bounds, for `successes` out of `trials`.

    Overdispersion cannot be estimated from single trials, so the uniform prior (1, 1) is returned
    if no row has more than one trial.
    """
    df = materialize(df.groupBy("successes", "trials").count())
    max_trials, mean_rate = df.agg(
        F.max("trials"), expr("sum(`count` * successes / trials) / sum(`count`)")
    ).first()
    if (max_trials or 0) < 2:
        return 1.0, 1.0

    # The likelihood is a ratio of rising factorials of alpha, beta and their sum. Each has its
    # own length, so the three histograms of lengths are sufficient statistics.
    factors = materialize(
        df.selectExpr("""stack(3,
                1, 0, successes, `count`,
                0, 1, trials - successes, `count`,
                1, 1, trials, -`count`
            ) as (has_alpha, has_beta, length, power)""")
        .groupBy("has_alpha", "has_beta", "length")
        .agg(F.sum("power").alias("power"))
        .selectExpr(
            "has_alpha",
            "has_beta",
            "stack(2, length, power, 0L, -power) as (at, power)",
        )
    )
    prior_terms = [
        col("has_alpha") * col("prior")[0],
        col("has_beta") * col("prior")[1],
    ]
    x, power = col("x"), col("power")
    log_likelihood = power * log_gamma(x)
    derivatives = {"slope": power * digamma(x), "bend": power * trigamma(x)}
    gradient = [col("slope") * term for term in prior_terms]
    information = [
        [
            -col("bend") * a * b - (gradient[i] if i == j else 0)
            for j, b in enumerate(prior_terms)
        ]
        for i, a in enumerate(prior_terms)
    ]
    agg_exprs = _sums(log_likelihood, gradient, information)

    def with_priors(priors: np.ndarray) -> DataFrame:
        exploded = factors.withColumn("prior", explode(lit(priors.tolist())))
        return exploded.withColumn("x", prior_terms[0] + prior_terms[1] + col("at"))

    def evaluate(log_params: np.ndarray) -> _Evaluation:
        return _evaluate(
            with_priors(np.exp([log_params])).withColumns(derivatives), agg_exprs
        )

    # The likelihood is not concave, so initialize with a grid search over concentrations.
    grid = np.outer(np.geomspace(lower, 2 * upper, 25), [mean_rate, 1 - mean_rate])
    grid = np.maximum(
        grid * np.minimum(1, upper / grid.max(axis=1, keepdims=True)), lower
    )
    grid_scores = (
        with_priors(np.unique(grid, axis=0))
        .groupBy("prior")
        .agg(F.sum(log_likelihood).alias("fit"))
    )
    initial_prior = grid_scores.orderBy(desc("fit"), "prior").first().prior
    best_log_params = _maximize(
        evaluate, np.log(initial_prior), (math.log(lower), math.log(upper))
    )
    alpha, beta = np.clip(np.exp(best_log_params), lower, upper)
    return float(alpha), float(beta)


def _linear_predictor(terms: Sequence[str], params: np.ndarray) -> Column:
    return reduce(
        add, (col(term) * float(weight) for term, weight in zip(terms, params))
    )


def _sums(
    log_likelihood: Column,
    gradient: Sequence[Column],
    information: Sequence[Sequence[Column]],
) -> list[Column]:
    return [
        F.sum(log_likelihood).alias("value"),
        array(*map(F.sum, gradient)).alias("gradient"),
        array(*(array(*map(F.sum, row)) for row in information)).alias("information"),
    ]


def _evaluate(df: DataFrame, agg_exprs: Sequence[Column]) -> _Evaluation:
    return _Evaluation(
        *(np.array(value, dtype=float) for value in df.agg(*agg_exprs).first())
    )


def _maximize(
    evaluate: Callable[[np.ndarray], _Evaluation],
    params: np.ndarray,
    bounds: tuple[float, float] | None = None,
) -> list[float] | None:
    """Maximize the log-likelihood using Newton's method with step halving.

    Without bounds, a likelihood that is flat in some direction has no unique finite maximum.
    """
    current, damping = evaluate(params), 1.0
    for _ in range(_MAX_PASSES):
        if bounds is None and _is_singular(current):
            return None
        step, step_size = _newton_step(current, params, bounds or (-math.inf, math.inf))
        if np.abs(step).max() < _STEP_TOLERANCE:
            return (params + step * step_size).tolist()
        trial_params = params + step * step_size * damping
        trial = evaluate(trial_params)
        if _is_finite(
            trial
        ) and trial.value >= current.value - _RELATIVE_TOLERANCE * max(
            abs(current.value), 1
        ):
            params = trial_params
            current = trial
            damping = 1.0
        else:
            damping /= 2
    raise ConvergenceError(
        f"no optimum after {_MAX_PASSES} passes; the last point was {params}"
    )


def _is_finite(evaluation: _Evaluation) -> bool:
    return all(np.isfinite(value).all() for value in evaluation)


def _is_singular(evaluation: _Evaluation) -> bool:
    if not _is_finite(evaluation):
        return True
    eigvals = np.linalg.eigvalsh(evaluation.information)
    return eigvals[0] < _RELATIVE_TOLERANCE * max(eigvals[-1], abs(evaluation.value), 1)


def _newton_step(
    evaluation: _Evaluation, params: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, float]:
    """Return an ascent step for the free parameters, and the fraction of it within the bounds."""

    def distance_to_bound(direction: np.ndarray) -> np.ndarray:
        return np.where(direction > 0, bounds[1] - params, params - bounds[0])

    free = distance_to_bound(evaluation.gradient) > _RELATIVE_TOLERANCE
    while free.any():
        eigvals, eigvecs = np.linalg.eigh(evaluation.information[np.ix_(free, free)])
        step = np.zeros_like(params)
        step[free] = eigvecs @ (
            eigvecs.T
            @ evaluation.gradient[free]
            / np.maximum(abs(eigvals), _RELATIVE_TOLERANCE)
        )
        at_bound = free & (distance_to_bound(step) <= _RELATIVE_TOLERANCE)
        if not at_bound.any():
            nonzero = step != 0
            return step, np.min(
                distance_to_bound(step)[nonzero] / abs(step[nonzero]), initial=1.0
            )
        free &= ~at_bound
    return np.zeros_like(params), 1.0
