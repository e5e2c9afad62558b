"""Statistical models of reliability and cadence, fitted to all flights."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    log1p,
    sequence,
    struct,
    try_divide,
)

from downrange.analysis.market import aggregate_by_provider_year
from downrange.analysis.maturation import (
    materialize_flight_log,
    flight_sequences,
    flights_to_success,
    number_flights,
)
from downrange.functions.outcomes import outcome_counts
from downrange.functions.times import utc_year
from downrange.operators.joins import join_lookup
from downrange.operators.likelihood import fit_beta_binomial, fit_cox, fit_logistic
from downrange.operators.ordered import with_running_columns
from downrange.operators.profiling import sum_or_zero
from downrange.operators.ranking import dense_rank_scores
from downrange.operators.summaries import with_period_totals, with_totals
from downrange.session import materialize

PRIOR_BOUNDS = (0.01, 1000.0)
# The debut era is measured in decades since this reference year.
ERA_ORIGIN = 1990


def pooled_reliability(flights: DataFrame) -> DataFrame:
    """Estimate each vehicle's success rate with empirical Bayes shrinkage towards the fleet rate.

    Vehicles with fewer flights are shrunk more. The shrinkage strength comes from a beta prior,
    fitted to all vehicles by maximum likelihood.
    """
    vehicles = materialize(
        flights.groupBy("config_id").agg(
            count("*").alias("flights"), *outcome_counts("successes")
        )
    )
    alpha, beta = fit_beta_binomial(
        vehicles.withColumnRenamed("flights", "trials"), *PRIOR_BOUNDS
    )
    return vehicles.withColumns(
        {
            "prior_alpha": lit(alpha),
            "prior_beta": lit(beta),
            "estimate": (col("successes") + alpha) / (col("flights") + alpha + beta),
        }
    )


def reliability_growth(flights: DataFrame) -> DataFrame:
    """Estimate odds ratios of success for log flight number and debut era (logistic regression)."""
    sequences = flight_sequences(flights)
    debuts = sequences.rows.groupBy("config_id").agg(
        _decades_since_origin(F.min("net")).alias("debut_era")
    )
    trial_counts = materialize(
        join_lookup(number_flights(sequences), debuts, ["config_id"])
        .groupBy("flight_no", "debut_era")
        .agg(count("*").alias("trials"), *outcome_counts("successes"))
    ).withColumns({"intercept": lit(1.0), "log_flight_no": log("flight_no")})
    terms = ["intercept", "log_flight_no", "debut_era"]
    sample_totals = trial_counts.agg(
        sum_or_zero("trials").alias("flights"),
        sum_or_zero("successes").alias("successes"),
    )
    return sample_totals.select(
        _exponentiate_coefficients(
            terms, fit_logistic(trial_counts, terms), "odds_ratio"
        ),
        "*",
    )


def maturity_hazard(flights: DataFrame) -> DataFrame:
    """Estimate hazard ratios of first success for debut era and provider experience (Cox model).

    Experience is ln(1 + the provider's flights strictly before the vehicle's debut).
    """
    flights = materialize_flight_log(flights)
    timestamp_counts = (
        flights.where("provider_id is not null").groupBy("provider_id", "net").count()
    )
    running_counts = with_running_columns(
        timestamp_counts, ["provider_id"], ["net"], sums={"so_far": col("count")}
    )
    prior_counts = running_counts.selectExpr(
        "provider_id", "net as debut", "so_far - `count` as earlier"
    )
    vehicles = materialize(
        flights_to_success(flights)
        .join(prior_counts, ["provider_id", "debut"], "left")
        .select(
            "duration",
            "observed",
            _decades_since_origin(col("debut")).alias("debut_era"),
            log1p(coalesce("earlier", lit(0))).alias("provider_experience"),
        )
    )
    terms = ["debut_era", "provider_experience"]
    sample_totals = vehicles.agg(
        count("*").alias("vehicles"), count_if("observed").alias("events")
    )
    return sample_totals.select(
        _exponentiate_coefficients(terms, fit_cox(vehicles, terms), "hazard_ratio"), "*"
    )


def cadence_forecast(
    flights: DataFrame, years_ahead: int, trend_years: int = 5
) -> DataFrame:
    """Forecast each provider's yearly flights, share and rank from its recent linear trend.

    The year of the latest flight is incomplete, so the trend ends with the preceding year.
    """
    if trend_years < 2 or years_ahead < 1:
        raise ValueError(
            "a forecast needs at least two years of trend and one year ahead"
        )
    provider_years = with_totals(
        aggregate_by_provider_year(flights, count("*").alias("flights")),
        last_year=F.max("launch_year") - 1,
    )
    # With years centered on the midpoint, years without flights add nothing to either sum.
    midpoint = (trend_years - 1) / 2
    sum_of_squares = trend_years * (trend_years**2 - 1) / 12
    years_ago = col("last_year") - col("launch_year")
    trends = (
        provider_years.where(
            col("provider_id").isNotNull() & years_ago.between(0, trend_years - 1)
        )
        .groupBy("provider_id", "last_year")
        .agg(
            (F.sum("flights") / trend_years).alias("level"),
            (F.sum((midpoint - years_ago) * col("flights")) / sum_of_squares).alias(
                "slope"
            ),
        )
    )
    predicted_flights = col("level") + col("slope") * (midpoint + col("ahead"))
    horizon = explode(sequence(lit(1), lit(years_ahead)))
    forecasts = trends.withColumn("ahead", horizon).select(
        "provider_id",
        (col("last_year") + col("ahead")).alias("forecast_year"),
        F.round(greatest(predicted_flights, lit(0.0)), 1).alias("forecast_flights"),
    )
    forecasts_with_totals = with_period_totals(
        forecasts, "forecast_year", market=F.sum("forecast_flights")
    )
    rank_lookup = dense_rank_scores(
        forecasts_with_totals, "forecast_year", "forecast_flights"
    )
    return join_lookup(
        forecasts_with_totals, rank_lookup, ["forecast_year", "forecast_flights"]
    ).select(
        *forecasts.columns,
        try_divide("forecast_flights", "market").alias("forecast_share"),
        "place",
    )


def _decades_since_origin(debut: Column) -> Column:
    return (utc_year(debut) - ERA_ORIGIN) / 10


def _exponentiate_coefficients(
    terms: Sequence[str], coefficients: Sequence[float] | None, ratio_alias: str
) -> Column:
    """Generate one row per term with exp(coefficient), or null if the fit has no optimum."""
    ratios = map(math.exp, coefficients) if coefficients else [None] * len(terms)
    term_structs = (
        struct(lit(term).alias("term"), lit(ratio).cast("double").alias(ratio_alias))
        for term, ratio in zip(terms, ratios)
    )
    return inline(array(*term_structs))
