"""Market metrics: cadence, reliability, share, mass to orbit, reuse and schedule adherence.

`market` holds the in-scope launches and `flights` the subset that has flown. Launches with a null
provider form their own group. Time-series metrics take the grouping columns (`by`), a time
`grain`, and a flag for including dates whose precision is coarser than that grain.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    grouping,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from downrange.functions.outcomes import (
    KNOWN_COUNT_COLUMNS,
    outcome_counts,
    outcome_flags,
    outcome_of,
    outcome_rates,
)
from downrange.functions.times import (
    days_between,
    is_coarse,
    period_length,
    period_start,
    utc_date,
    utc_decade,
    utc_year,
)
from downrange.layers.scope import market_launches
from downrange.layers.silver import (
    classify_outcome,
    apply_precision_filter,
    cast_silver_columns,
)
from downrange.layers.staging import flatten_archived_pages, get_record_paths
from downrange.operators.joins import join_null_safe
from downrange.operators.ranking import dense_rank_scores
from downrange.operators.summaries import (
    fill_missing_periods,
    summarize_histogram,
    with_period_totals,
)
from downrange.session import materialize


def aggregate_by_provider_year(flights: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate the given measures by `launch_year` and `provider_id`."""
    return flights.groupBy(utc_year("net").alias("launch_year"), "provider_id").agg(
        *measures
    )


def market_overview(flights: DataFrame) -> DataFrame:
    """Return outcome counts, success rate and market share per year and provider."""
    provider_years = aggregate_by_provider_year(
        flights,
        F.min("provider_name").alias("provider_name"),
        count("*").alias("launches"),
        *outcome_counts(*KNOWN_COUNT_COLUMNS),
    )
    return with_period_totals(
        provider_years, "launch_year", market=F.sum("launches")
    ).selectExpr(
        *provider_years.columns,
        "successes / launches as success_rate",
        "launches / market as share",
    )


def launch_cadence(
    flights: DataFrame,
    by: Sequence[str],
    grain: str,
    *,
    include_coarse: bool,
    trailing: int,
) -> DataFrame:
    """Count flights per group and period, zero-filling gaps between its first and last period.

    `trailing_flights` is a rolling sum over `trailing` periods, ending with the current one.
    """
    counts = _aggregate_by_period(
        flights, by, grain, include_coarse, count("*").alias("flights")
    )
    trailing_window = (
        Window.partitionBy(*by).orderBy("period_start").rowsBetween(1 - trailing, 0)
    )
    return fill_missing_periods(
        counts, by, "period_start", "flights", grain
    ).withColumn("trailing_flights", F.sum("flights").over(trailing_window))


def reliability(market: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return launch counts by outcome and the three rates over known outcomes, per group."""
    counts = outcome_counts(*KNOWN_COUNT_COLUMNS, "pending", "unknown_status")
    return (
        market.groupBy(*by)
        .agg(count_if("is_outcome_known").alias("known_outcomes"), *counts)
        .withColumns(outcome_rates("known_outcomes"))
    )


def market_share(
    flights: DataFrame, by: Sequence[str], grain: str, *, include_coarse: bool
) -> DataFrame:
    """Return each group's share of flights per period, along with its previous-period share."""
    counts = _aggregate_by_period(
        flights, by, grain, include_coarse, count("*").alias("flights")
    )
    counts = materialize(counts)
    periods = counts.groupBy("period_start").agg(
        F.sum("flights").alias("market_flights")
    )

    def lag_one_period(column: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("period_start")
        is_consecutive = lag("period_start").over(window) + period_length(grain) == col(
            "period_start"
        )
        return when(is_consecutive, lag(column).over(window))

    # Small enough to broadcast: one row per calendar period.
    totals = broadcast(
        periods.withColumn("market_before", lag_one_period("market_flights"))
    )
    return (
        counts.withColumn("flights_before", lag_one_period("flights", *by))
        .join(totals, "period_start")
        .selectExpr(
            *counts.columns,
            "market_flights",
            "flights / market_flights as share",
            "coalesce(flights_before, 0) / market_before as previous_share",
        )
    )


def market_concentration(flights: DataFrame) -> DataFrame:
    """Return yearly market concentration, excluding flights with a null provider.

    `hhi` is the Herfindahl-Hirschman index, the sum of squared shares. Its inverse is the
    equivalent number of equal-sized providers, indicating if there is room for a second or third.
    """
    provider_years = aggregate_by_provider_year(
        flights.where("provider_id is not null"), count("*").alias("n")
    )
    total = F.sum("n")
    hhi = F.sum(F.pow("n", 2)) / F.pow(total, 2)
    return provider_years.groupBy("launch_year").agg(
        count("*").alias("providers"),
        total.alias("flights"),
        (F.max("n") / total).alias("leader_share"),
        hhi.alias("hhi"),
        (1 / hhi).alias("effective_providers"),
    )


def program_summary(flights: DataFrame, program_bridge: DataFrame) -> DataFrame:
    """Return flight count, success rate and year range per program in the launch-program bridge.

    `weighted_flights` allocates each flight evenly to its programs, so it is additive across them.
    """
    return (
        flights.join(program_bridge, "launch_id")
        .groupBy("program_id")
        .agg(
            F.min("program_name").alias("program_name"),
            count("*").alias("flights"),
            F.sum(1 / col("program_count")).alias("weighted_flights"),
            avg(outcome_flags("successes")["successes"]).alias("success_rate"),
            utc_year(F.min("net")).alias("first_year"),
            utc_year(F.max("net")).alias("last_year"),
        )
    )


def with_details(flights: DataFrame, details: DataFrame) -> DataFrame:
    """Add delivered `mass_kg` and a `reused` booster flag; null where the source has no data.

    Arrays are aggregated within each row, so the join never fans out flights.
    """
    masses = F.filter("payloads.mass", lambda mass: mass >= 0)
    reuse_flags = col("launcher_stage.reused")
    launch_metrics = details.select(
        "launch_id",
        aggregate(
            masses,
            lit(None).cast("double"),
            lambda total, mass: coalesce(total + mass, mass),
        ).alias("mass_kg"),
        when(array_size(reuse_flags) > 0, array_contains(reuse_flags, True)).alias(
            "reused"
        ),
    )
    delivered_mass = when(col("outcome") == "success", col("mass_kg"))
    return flights.join(launch_metrics, "launch_id", "left").withColumn(
        "mass_kg", delivered_mass
    )


def mass_share(
    flights: DataFrame,
    details: DataFrame,
    by: Sequence[str],
    grain: str,
    *,
    include_coarse: bool,
) -> DataFrame:
    """Return each group's share of delivered mass per period. Unknown mass is null, not zero."""
    successful_flights = with_details(flights.where("outcome = 'success'"), details)
    aggregated = _aggregate_by_period(
        successful_flights, by, grain, include_coarse, *_mass_measures("coverage")
    )
    return with_period_totals(
        aggregated, "period_start", market=F.sum("mass_kg")
    ).select(*aggregated.columns, try_divide("mass_kg", "market").alias("mass_share"))


def reuse_rate(
    flights: DataFrame,
    details: DataFrame,
    by: Sequence[str],
    grain: str,
    *,
    include_coarse: bool,
) -> DataFrame:
    """Return the booster reuse rate per period and group, over flights with known reuse status."""
    enriched = with_details(flights, details)
    return _aggregate_by_period(
        enriched, by, grain, include_coarse, *_reuse_measures("coverage")
    )


def period_kpis(
    flights: DataFrame,
    details: DataFrame,
    unit_columns: Mapping[str, str],
    grains: Sequence[str],
    *,
    include_coarse: bool,
) -> DataFrame:
    """Compute flight share, mass share and reuse for several grains and units in one aggregation.

    `unit_columns` maps each unit name, such as `provider`, to its id column.
    """
    period_structs = (
        struct(
            lit(grain).alias("grain"),
            period_start("net", grain).alias("period_start"),
            is_coarse(col("net_precision_name"), grain).alias("is_coarse"),
        )
        for grain in grains
    )
    unit_structs = (
        struct(lit(unit).alias("unit"), col(column).cast("string").alias("unit_id"))
        for unit, column in unit_columns.items()
    )
    market_keys = ["grain", "period_start", "unit"]
    aggregated = (
        with_details(flights, details)
        .select("*", inline(array(*period_structs)))
        .where(lit(include_coarse) | ~col("is_coarse"))
        .select("*", inline(array(*unit_structs)))
        .groupBy(*market_keys, "unit_id")
        .agg(*_mass_measures("mass_coverage"), *_reuse_measures("reuse_coverage"))
    )
    totals = {"market_flights": F.sum("flights"), "market_mass": F.sum("mass_kg")}
    return with_period_totals(aggregated, *market_keys, **totals).selectExpr(
        *market_keys,
        "unit_id",
        "flights",
        "flights / market_flights as share",
        "mass_kg",
        "try_divide(mass_kg, market_mass) as mass_share",
        "mass_coverage",
        "reuse_rate",
        "reuse_coverage",
    )


def booster_turnaround(flights: DataFrame, details: DataFrame) -> DataFrame:
    """Return the flight count and turnaround days for each booster that flew more than once.

    Flights are pre-aggregated by day, so each window partition has at most one row per day.
    """
    boosters = details.select(
        "launch_id", col("launcher_stage.launcher_id").alias("boosters")
    )
    daily_counts = (
        apply_precision_filter(flights, "day", include_coarse=False)
        .join(boosters, "launch_id")
        .select(
            utc_date("net").alias("day"),
            explode(array_distinct("boosters")).alias("launcher_id"),
        )
        .where("launcher_id is not null")
        .groupBy("launcher_id", "day")
        .agg(count("*").alias("flights"))
    )
    previous_flight_day = lag("day").over(
        Window.partitionBy("launcher_id").orderBy("day")
    )
    # A day's first flight gets the gap since the previous flight; the rest get zero days.
    turnarounds = daily_counts.withColumn(
        "wait", datediff("day", previous_flight_day)
    ).selectExpr(
        "launcher_id",
        "day",
        "stack(2, wait, bigint(wait is not null), 0, flights - 1) as (days, turnarounds)",
    )
    summary = summarize_histogram(
        turnarounds,
        ["launcher_id"],
        "days",
        "turnarounds",
        (F.sum("turnarounds") + 1).alias("flights"),
        F.min("day").alias("first_flight"),
        F.max("day").alias("last_flight"),
        F.min(when(col("turnarounds") > 0, col("days")))
        .cast("bigint")
        .alias("min_days"),
    )
    return summary.where("flights > 1").selectExpr(
        "launcher_id",
        "flights",
        "first_flight",
        "last_flight",
        "min_days",
        "median as median_days",
    )


def launch_slips(landings: DataFrame, vehicle_classes: DataFrame) -> DataFrame:
    """Return `slip_days` for each market launch that was first seen pending and has since flown.

    Reads the archive because bronze keeps only the latest estimate of a launch time.
    """
    columns = ["net", "status_id", "provider_id", "config_id", "orbit_name"]
    records = flatten_archived_pages(
        landings, get_record_paths("launch_id", "last_updated", *columns)
    )
    versions = cast_silver_columns(records).dropna(
        subset=["launch_id", "net", "last_updated"]
    )
    version_order = struct("last_updated", "source_file", "net", "pos")
    launches = versions.groupBy("launch_id").agg(
        min_by(struct("net", "status_id"), version_order).alias("first"),
        max_by(struct(*columns), version_order).alias("last"),
    )
    initially_pending = launches.where(
        outcome_of(col("first.status_id")) == "pending"
    ).select(
        "launch_id", "last.*", days_between("first.net", "last.net").alias("slip_days")
    )
    return market_launches(
        classify_outcome(initially_pending).where("is_outcome_known"), vehicle_classes
    )


def schedule_slip(slips: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate `launch_slips` output into on-time rate and slip statistics per group."""
    slip_days = col("slip_days")
    launch_count = col("count")
    summary = summarize_histogram(
        slips.groupBy(*by, slip_days).count(),
        by,
        "slip_days",
        "count",
        F.sum(launch_count).alias("launches"),
        F.sum(when(slip_days <= 0, launch_count).otherwise(0)).alias("on_time"),
        (F.sum(slip_days * launch_count) / F.sum(launch_count)).alias("mean_slip_days"),
        F.max(slip_days).alias("max_slip_days"),
    )
    return summary.selectExpr(
        *by,
        "launches",
        "on_time",
        "on_time / launches as on_time_rate",
        "mean_slip_days",
        "median as median_slip_days",
        "max_slip_days",
    )


def rank_thresholds(flights: DataFrame, ranks: Sequence[int]) -> DataFrame:
    """Return the providers at the given flight-count ranks in each past year, with their metrics."""
    provider_years = with_period_totals(
        aggregate_by_provider_year(
            flights, count("*").alias("flights"), *outcome_counts("successes")
        ),
        "launch_year",
        market=F.sum("flights"),
    )
    current_year = provider_years.agg(F.max("launch_year")).scalar()
    eligible = provider_years.where(col("launch_year") < current_year).where(
        "provider_id is not null"
    )
    rank_lookup = dense_rank_scores(eligible, "launch_year", "flights").where(
        col("place").isin(*ranks)
    )
    # Small enough to broadcast: one row per calendar year and requested rank.
    return join_null_safe(
        eligible, broadcast(rank_lookup), ["launch_year", "flights"]
    ).selectExpr(
        "launch_year",
        "provider_id",
        "place",
        "flights",
        "successes / flights as success_rate",
        "flights / market as share",
        "top_score as leader_flights",
    )


def dashboard_totals(flights: DataFrame, details: DataFrame) -> DataFrame:
    """Return market totals for every grouping set of decade, provider and orbit.

    Flights are pre-aggregated by vehicle and all three dimensions, so the cube's eightfold
    expansion and the exact distinct count of vehicles process far fewer rows.
    """
    dimensions = ["decade", "provider_id", "orbit_name"]
    pre_aggregated = (
        with_details(flights, details)
        .withColumn("decade", utc_decade("net"))
        .groupBy(*dimensions, "config_id")
        .agg(
            count("*").alias("flights"),
            *outcome_counts("successes", "partial_failures"),
            count_if("reused").alias("reused_flights"),
            F.sum("mass_kg").alias("mass_kg"),
        )
    )
    grouping_label = concat_ws(
        ",", *(when(grouping(dim) == 0, dim) for dim in dimensions)
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        when(grouping_label == "", "all").otherwise(grouping_label).alias("grouped_by"),
        *(
            F.sum(name).alias(name)
            for name in ("flights", "successes", "partial_failures")
        ),
        count_distinct("config_id").alias("vehicles"),
        (F.sum("successes") / F.sum("flights")).alias("success_rate"),
        *(F.sum(name).alias(name) for name in ("reused_flights", "mass_kg")),
    )
    return totals.select("grouped_by", *totals.drop("grouped_by").columns)


def _aggregate_by_period(
    flights: DataFrame,
    by: Sequence[str],
    grain: str,
    include_coarse: bool,
    *measures: Column,
) -> DataFrame:
    filtered = apply_precision_filter(flights, grain, include_coarse=include_coarse)
    return filtered.groupBy(period_start("net", grain).alias("period_start"), *by).agg(
        *measures
    )


def _mass_measures(coverage_alias: str) -> list[Column]:
    success_count = count_if(col("outcome") == "success")
    return [
        success_count.alias("successes"),
        count("mass_kg").alias("with_mass"),
        try_divide(count("mass_kg"), success_count).alias(coverage_alias),
        F.sum("mass_kg").alias("mass_kg"),
    ]


def _reuse_measures(coverage_alias: str) -> list[Column]:
    known_count = count("reused")
    reused_count = count_if("reused")
    return [
        count("*").alias("flights"),
        known_count.alias("known_flights"),
        reused_count.alias("reused_flights"),
        try_divide(reused_count, known_count).alias("reuse_rate"),
        (known_count / count("*")).alias(coverage_alias),
    ]
