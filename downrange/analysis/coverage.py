"""Data coverage reports: missing values and the bias they can introduce into metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from downrange.analysis.raw_records import recent_sample
from downrange.functions.times import GRAINS, is_coarse, utc_date, utc_decade
from downrange.layers.scope import (
    UNKNOWN_ORBIT,
    flew_to_orbit,
    filter_flown,
    market_scope,
)
from downrange.operators.profiling import sample_bias
from downrange.operators.sampling import stratified_sample
from downrange.operators.summaries import with_period_totals, with_totals
from downrange.session import materialize

AUDITED_FIELDS = (
    "name",
    "net",
    "net_precision_name",
    "provider_id",
    "config_id",
    "mission_id",
    "mission_name",
    "orbit_id",
    "orbit_name",
    "pad_id",
)


def precision_counts(launches: DataFrame) -> DataFrame:
    """Count launches per day, month, quarter and year, split by date precision at that grain."""
    precision = col("net_precision_name")
    day = col("day")
    daily_counts = launches.groupBy(utc_date("net").alias("day")).agg(
        count("*").alias("launches"),
        *(
            count_if(is_coarse(precision, grain)).alias(f"coarse_{grain}")
            for grain in GRAINS
        ),
    )
    period_structs = (
        struct(
            lit(grain).alias("grain"),
            (day if grain == "day" else trunc(day, grain)).alias("period_start"),
            col(f"coarse_{grain}").alias("coarse"),
        )
        for grain in GRAINS
    )
    return (
        daily_counts.where(day.isNotNull())
        .select("launches", inline(array(*period_structs)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum(col("launches") - col("coarse")).alias("precise_launches"),
            F.sum("coarse").alias("coarse_launches"),
            F.sum("launches").alias("all_launches"),
        )
    )


def missing_by_decade(launches: DataFrame) -> DataFrame:
    """Count launches missing a mission or orbit per decade, with `Unknown` orbits kept separate."""
    return (
        launches.groupBy(utc_decade("net").alias("decade"))
        .agg(
            count("*").alias("launches"),
            count_if(isnull("mission_id") & isnull("mission_name")).alias("no_mission"),
            count_if(isnull("orbit_name")).alias("no_orbit"),
            count_if(col("orbit_name") == UNKNOWN_ORBIT).alias("unknown_orbit"),
        )
        .withColumn("missing_rate", col("no_orbit") / col("launches"))
    )


def missing_by_provider(launches: DataFrame) -> DataFrame:
    """Compare each provider's orbit null rate with that of all other providers, per decade."""
    provider_counts = launches.groupBy(
        utc_decade("net").alias("decade"), "provider_id"
    ).agg(
        count("*").alias("launches"), count_if(isnull("orbit_name")).alias("no_orbit")
    )
    counts_with_totals = with_period_totals(
        provider_counts,
        "decade",
        all_launches=F.sum("launches"),
        all_missing=F.sum("no_orbit"),
    )
    return counts_with_totals.selectExpr(
        *provider_counts.columns,
        "no_orbit / launches as missing_rate",
        "try_divide(all_missing - no_orbit, all_launches - launches) as others_rate",
    )


def orbit_breakdown(market: DataFrame) -> DataFrame:
    """Compute market launch counts and shares by orbit. The null row shows the coverage gap."""
    orbit_counts = market.groupBy("orbit_name").agg(count("*").alias("launches"))
    recorded = when(col("orbit_name").isNotNull(), col("launches"))
    return with_totals(
        orbit_counts, overall=F.sum("launches"), recorded=F.sum(recorded)
    ).select(
        *orbit_counts.columns,
        (col("launches") / col("overall")).alias("share"),
        (recorded / col("recorded")).alias("recorded_share"),
    )


def scope_rule_bias(launches: DataFrame, classes: DataFrame) -> DataFrame:
    """Compare provider shares per decade when scoping by vehicle versus by recorded orbit."""
    provider_counts = (
        market_scope(filter_flown(launches), classes)
        .groupBy(utc_decade("net").alias("decade"), "provider_id")
        .agg(
            count_if("in_scope").alias("by_vehicle"),
            count_if(flew_to_orbit()).alias("by_orbit"),
        )
        .where("by_vehicle + by_orbit > 0")
    )
    counts_with_totals = with_period_totals(
        provider_counts,
        "decade",
        vehicle_total=F.sum("by_vehicle"),
        orbit_total=F.sum("by_orbit"),
    )
    return counts_with_totals.select(
        *provider_counts.columns,
        try_divide("by_vehicle", "vehicle_total").alias("vehicle_share"),
        try_divide("by_orbit", "orbit_total").alias("orbit_share"),
    )


def recent_sample_bias(launches: DataFrame, sample_size: int) -> DataFrame:
    """Compare null rates in the most recent flown launches with those in all flown launches."""
    # Only nullness matters, so replace values with flags to narrow the rows that are read twice.
    flag_columns = [name for name in AUDITED_FIELDS if name != "net"]
    not_null_flags = (when(isnotnull(name), True).alias(name) for name in flag_columns)
    population = materialize(
        launches.where("is_outcome_known").select(
            "launch_id", "net", "status_id", *not_null_flags
        )
    )
    return sample_bias(
        recent_sample(population, sample_size), population, AUDITED_FIELDS
    )


def audit_sample(launches: DataFrame, one_in: int, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of launches, proportionally stratified by decade."""
    launch_decades = launches.select(utc_decade("net").alias("decade"), "launch_id")
    return stratified_sample(
        launch_decades, "decade", "launch_id", one_in, seed
    ).selectExpr(
        "decade", "draw_no", "launch_id", "stratum_rows as decade_launches", "weight"
    )
