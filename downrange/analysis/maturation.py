"""Reliability growth and cadence ramp-up of new vehicles, aligned on their first flight.

A vehicle's flights are ordered by launch time, then launch id. The data can be heavily skewed
towards one vehicle, so sequences use `operators.ordered` rather than a window per vehicle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    isnull,
    lit,
    max_by,
    min_by,
    nullif,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from downrange.functions.outcomes import (
    KNOWN_COUNT_COLUMNS,
    outcome_counts,
    outcome_flags,
    outcome_rates,
)
from downrange.functions.statistics import Z_95, wilson_interval
from downrange.functions.times import SECONDS_PER_DAY, utc_date, utc_decade
from downrange.layers.scope import orbital_vehicles
from downrange.layers.silver import apply_precision_filter
from downrange.operators.dedupe import nth_per_key
from downrange.operators.joins import join_lookup
from downrange.operators.ordered import Slices, with_running_columns
from downrange.operators.profiling import sum_or_zero
from downrange.operators.summaries import fill_missing_periods, summarize_histogram
from downrange.operators.survival import kaplan_meier, log_rank
from downrange.session import materialize

FLIGHT_ORDER = ("net", "launch_id")
YEAR_DAYS = 365

# Standard lift classes and their minimum capacity to low Earth orbit, in kg.
LIFT_CLASSES = {"super_heavy": 50_000, "heavy": 20_000, "medium": 2_000, "small": 0}


def flight_sequences(flights: DataFrame) -> Slices:
    """Return each vehicle's ordered flights, keeping only the keys and outcome."""
    projected = flights.select("config_id", *FLIGHT_ORDER, "outcome")
    return Slices.cut(projected, ["config_id"], FLIGHT_ORDER)


def number_flights(sequences: Slices, *count_columns: str) -> DataFrame:
    """Add a per-vehicle `flight_no` and running totals of the named outcome counts."""
    return sequences.scan(
        number="flight_no", sums=outcome_flags(*count_columns)
    ).result()


def flight_numbers(market: DataFrame) -> DataFrame:
    """Return every market launch with its `flight_no`, which is null if it has not flown."""
    is_flight = col("is_outcome_known") & col("net").isNotNull()
    launches = market.select(
        "launch_id", "config_id", "net", "outcome", "is_outcome_known"
    )
    running_counts = with_running_columns(
        launches, ["config_id"], FLIGHT_ORDER, sums={"flight_no": is_flight.cast("int")}
    )
    numbered = running_counts.withColumn("flight_no", when(is_flight, col("flight_no")))
    return numbered.drop("is_outcome_known")


def maturation_curve(flights: DataFrame, z: float = Z_95) -> DataFrame:
    """Return cumulative outcome rates per vehicle and flight, with a Wilson interval for success."""
    lower, upper = wilson_interval(col("successes"), col("flight_no"), z)
    return (
        number_flights(flight_sequences(flights), *KNOWN_COUNT_COLUMNS)
        .select("config_id", "flight_no", "launch_id", *KNOWN_COUNT_COLUMNS)
        .withColumns(
            {**outcome_rates("flight_no"), "band_low": lower, "band_high": upper}
        )
    )


def unit_maturation_curve(
    flights: DataFrame, unit_bridge: DataFrame, unit: str
) -> DataFrame:
    """Return cumulative success rates for a parent unit, such as a family, and for each vehicle.

    `unit_bridge` maps `config_id` to `<unit>_id`. A flight counts once in each of its units.
    """
    unit_id_col = f"{unit}_id"
    unit_flight_no_col = f"{unit}_flight_no"
    vehicle_flights = number_flights(flight_sequences(flights), "successes")
    unit_flights = with_running_columns(
        join_lookup(
            vehicle_flights, unit_bridge.select("config_id", unit_id_col), ["config_id"]
        ),
        [unit_id_col],
        FLIGHT_ORDER,
        number=unit_flight_no_col,
        sums={"unit_successes": outcome_flags("successes")["successes"]},
    )
    return unit_flights.selectExpr(
        unit_id_col,
        unit_flight_no_col,
        "launch_id",
        "config_id",
        f"unit_successes / {unit_flight_no_col} as {unit}_success_rate",
        "flight_no as vehicle_flight_no",
        "successes / flight_no as vehicle_success_rate",
    )


def reliability_by_flight(flights: DataFrame) -> DataFrame:
    """Return outcome counts and rates by flight number across all vehicles."""
    return (
        number_flights(flight_sequences(flights))
        .groupBy("flight_no")
        .agg(count("*").alias("vehicles"), *outcome_counts(*KNOWN_COUNT_COLUMNS))
        .withColumns(outcome_rates("vehicles"))
    )


def cadence_ramp(flights: DataFrame, *, include_coarse: bool) -> DataFrame:
    """Return days since the vehicle's first and previous flights, and its rolling 365-day count."""
    dated_flights = apply_precision_filter(
        flights, "day", include_coarse=include_coarse
    ).select(
        "config_id",
        *FLIGHT_ORDER,
        "is_coarse",
        unix_date(utc_date("net")).cast("bigint").alias("day"),
    )
    sequences = Slices.cut(dated_flights, ["config_id"], FLIGHT_ORDER)
    numbered = sequences.scan(
        number="flight_no", previous={"last_day": col("day")}
    ).result()
    # Partition size is bounded because there is at most one row per vehicle and day.
    vehicle_window = Window.partitionBy("config_id").orderBy("day")
    daily_counts = (
        sequences.rows.groupBy("config_id", "day")
        .count()
        .withColumns(
            {
                "first_day": F.min("day").over(vehicle_window),
                "flights_last_365": F.sum("count").over(
                    vehicle_window.rangeBetween(1 - YEAR_DAYS, 0)
                ),
            }
        )
    )
    return join_lookup(numbered, daily_counts, ["config_id", "day"]).selectExpr(
        "config_id",
        "flight_no",
        "launch_id",
        "day - first_day as days_since_first",
        "day - last_day as days_since_previous",
        "flights_last_365",
        "is_coarse",
    )


def flight_gap_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return approximate quantiles of days to a vehicle's next flight, per decade and outcome.

    The relative rank error is at most 1 / `accuracy`. Tasks shuffle sketches, not individual gaps.
    """
    lagged = with_running_columns(
        flights.select("config_id", *FLIGHT_ORDER, "outcome"),
        ["config_id"],
        FLIGHT_ORDER,
        previous={"last": struct("net", "outcome")},
    )
    gap_days = (unix_micros("net") - unix_micros("last.net")) / (SECONDS_PER_DAY * 1e6)
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        gap_days, [pct / 100 for pct in percentiles], accuracy
    )
    return (
        lagged.where("last is not null")
        .groupBy(
            utc_decade("last.net").alias("decade"), col("last.outcome").alias("outcome")
        )
        .agg(
            count("*").alias("gaps"),
            *(quantiles[i].alias(f"p{pct}_days") for i, pct in enumerate(percentiles)),
        )
    )


def materialize_flight_log(flights: DataFrame) -> DataFrame:
    """Materialize the flight columns needed for survival analysis, which makes several passes."""
    return materialize(
        flights.select("config_id", *FLIGHT_ORDER, "outcome", "provider_id")
    )


def flights_to_success(flights: DataFrame, successes: int = 1) -> DataFrame:
    """Return each vehicle's `duration`, in flights, to reach the target number of `successes`.

    Expects the output of `materialize_flight_log`. Vehicles below the target are right-censored:
    `observed` is false and `duration` is their flight count to date.
    `debut` and `provider_id` come from the vehicle's first flight.
    """
    if successes < 1:
        raise ValueError("successes must be at least 1")
    # Finding the nth success and counting up to it is cheaper than numbering all flights.
    sort_key = struct(*FLIGHT_ORDER)
    nth_successes = nth_per_key(
        flights.where("outcome = 'success'"), ["config_id"], FLIGHT_ORDER, successes
    ).select("config_id", sort_key.alias("goal"))
    return (
        join_lookup(flights, nth_successes, ["config_id"], "left")
        .where(isnull("goal") | (sort_key <= col("goal")))
        .groupBy("config_id")
        .agg(
            count("*").alias("duration"),
            (count("goal") > 0).alias("observed"),
            F.min("net").alias("debut"),
            min_by("provider_id", sort_key).alias("provider_id"),
        )
    )


def survival_cohort(
    launches: DataFrame, vehicle_classes: DataFrame, configs: DataFrame
) -> DataFrame:
    """Return orbital vehicles, flown or not, plus unclassified catalog vehicles with no launches."""
    in_development = (
        configs.select(col("id").cast("string").alias("config_id"))
        .distinct()
        .join(vehicle_classes, "config_id", "anti")
        .join(launches.select("config_id").distinct(), "config_id", "anti")
    )
    return orbital_vehicles(vehicle_classes).union(in_development)


def survival_curve(
    flights: DataFrame, cohort: DataFrame, successes: int = 1
) -> DataFrame:
    """Estimate the fraction of a cohort still below the target `successes` at each flight count.

    Vehicles that have not reached the target are censored. Dropping them would bias the curve
    towards faster maturation.
    """
    vehicles = cohort.join(
        flights_to_success(materialize_flight_log(flights), successes),
        "config_id",
        "left",
    )
    return kaplan_meier(vehicles.fillna({"duration": 0, "observed": False}))


def maturation_by_era(flights: DataFrame) -> DataFrame:
    """Compare first successes to the log-rank expectation per debut decade; above 1 is faster."""
    vehicles = flights_to_success(materialize_flight_log(flights))
    return (
        log_rank(
            vehicles.withColumn("debut_decade", utc_decade("debut")), "debut_decade"
        )
        .withColumnRenamed("subjects", "vehicles")
        .withColumn("speed_ratio", try_divide("observed_events", "expected_events"))
    )


def focus_vs_field(
    flights: DataFrame, config_id: str | None = None, min_flights: int = 10
) -> DataFrame:
    """Return one vehicle's success rate, rank and peer median at each of its flight numbers.

    Peers are the other vehicles that reached that flight number. If `config_id` is omitted, the
    newest vehicle with at least `min_flights` flights is used.
    """
    sequences = flight_sequences(flights)
    vehicles = sequences.rows.groupBy("config_id").agg(
        count("*").alias("n"), F.min("net").alias("debut")
    )
    is_eligible = (
        col("n") >= min_flights if config_id is None else col("config_id") == config_id
    )
    focus_row = vehicles.where(is_eligible).orderBy(desc("debut"), "config_id").first()
    focus_id, max_flight_no = (
        (focus_row.config_id, focus_row.n) if focus_row else (None, 0)
    )

    # At flight n, vehicles differ only in success count (0 to n), so a histogram is sufficient.
    is_focus = col("config_id") == focus_id
    histogram = (
        number_flights(sequences, "successes")
        .where(col("flight_no") <= max_flight_no)
        .groupBy("flight_no", "successes")
        .agg(count_if(~is_focus).alias("peers"), bool_or(is_focus).alias("has_focus"))
        .withColumn(
            "own",
            max_by("successes", "has_focus").over(Window.partitionBy("flight_no")),
        )
    )
    peers_ahead = sum_or_zero(when(col("successes") > col("own"), col("peers")))
    summary = summarize_histogram(
        histogram,
        ["flight_no", "own"],
        "successes",
        "peers",
        F.sum("peers").alias("peers"),
        (peers_ahead + 1).alias("place"),
    )
    return summary.select(
        "flight_no",
        lit(focus_id).cast("string").alias("config_id"),
        (col("own") / col("flight_no")).alias("success_rate"),
        "peers",
        "place",
        (col("median") / col("flight_no")).alias("peer_median"),
    )


def early_year_metrics(
    flights: DataFrame, vehicle_classes: DataFrame, years: int
) -> DataFrame:
    """Return flights, reliability and share for each vehicle's first completed 365-day years."""
    daily_counts = materialize(
        flights.groupBy("config_id", utc_date("net").alias("day")).agg(
            count("*").alias("flights"), *outcome_counts("successes")
        )
    )
    daily_totals = daily_counts.groupBy("day").agg(F.sum("flights").alias("flights"))
    trailing_window = Window.orderBy("day").rowsBetween(1 - YEAR_DAYS, 0)
    # One row per calendar day up to the latest flight, so the join below drops incomplete years.
    trailing_totals = fill_missing_periods(
        daily_totals, [], "day", "flights", "day"
    ).select(
        col("day").alias("last_day"),
        F.sum("flights").over(trailing_window).alias("market_flights"),
    )

    service_year = floor(datediff("day", "debut_date") / YEAR_DAYS).cast("int") + 1
    is_in_year = col("age") == col("life_year")
    vehicle_years = (
        daily_counts.withColumn(
            "debut_date", F.min("day").over(Window.partitionBy("config_id"))
        )
        .withColumn("age", service_year)
        .where(col("age") <= years)
        .withColumn("life_year", explode(sequence("age", lit(years))))
        .groupBy("config_id", "life_year", "debut_date")
        .agg(
            sum_or_zero(when(is_in_year, col("flights"))).alias("flights"),
            sum_or_zero(when(is_in_year, col("successes"))).alias("successes"),
            (F.sum("successes") / F.sum("flights")).alias("success_rate_so_far"),
        )
    )
    return (
        vehicle_years.join(
            vehicle_classes.select("config_id", "leo_capacity"), "config_id", "left"
        )
        .withColumn(
            "last_day", date_add("debut_date", col("life_year") * YEAR_DAYS - 1)
        )
        .join(broadcast(trailing_totals), "last_day")
        .select(
            "config_id",
            "life_year",
            "debut_date",
            "leo_capacity",
            "flights",
            "successes",
            "success_rate_so_far",
            "market_flights",
            try_divide("flights", "market_flights").alias("share"),
        )
    )


def entry_benchmark(vehicle_years: DataFrame) -> DataFrame:
    """Aggregate `early_year_metrics` by lift class and service year to benchmark new vehicles.

    A null or non-positive capacity is uninformative and maps to the class `unknown`.
    """
    capacity = when(col("leo_capacity") > 0, col("leo_capacity"))
    class_exprs = (
        when(capacity >= min_kg, name) for name, min_kg in LIFT_CLASSES.items()
    )
    lower, upper = wilson_interval(F.sum("successes"), nullif(F.sum("flights"), lit(0)))
    has_flown = F.sum("flights") > 0
    return vehicle_years.groupBy(
        coalesce(*class_exprs, lit("unknown")).alias("lift_class"), "life_year"
    ).agg(
        count("*").alias("vehicles"),
        count_if(col("flights") > 0).alias("active_vehicles"),
        avg("flights").alias("mean_flights"),
        F.max("flights").alias("best_flights"),
        F.max("share").alias("best_share"),
        try_divide(F.sum("successes"), F.sum("flights")).alias("success_rate"),
        when(has_flown, lower).alias("band_low"),
        when(has_flown, upper).alias("band_high"),
    )
