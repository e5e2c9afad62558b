"""Queries on the orbital launch market and its providers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from downrange.analysis import coverage, market, models
from downrange.layers.bronze import get_latest_rows
from downrange.layers.scope import filter_flown, market_launches
from downrange.layers.silver import to_silver
from downrange.layers.staging import flatten_archived_pages
from downrange.operators.bridge import build_bridge_table
from downrange.plans.dataset import Dataset
from downrange.schemas import FLAT_COLUMNS


def market_overview_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's yearly market share and reliability end to end from raw pages."""
    data = Dataset(spark, data_dir)
    launches = to_silver(
        get_latest_rows(flatten_archived_pages(data.landings).select(*FLAT_COLUMNS))
    )
    return market.market_overview(filter_flown(market_launches(launches, data.classes)))


def orbit_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the market by orbit, including the share of launches with a missing orbit."""
    return coverage.orbit_breakdown(Dataset(spark, data_dir).market)


def scope_rule_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the market share bias from defining scope by recorded orbit instead of vehicle."""
    data = Dataset(spark, data_dir)
    return coverage.scope_rule_bias(data.launches, data.classes)


def launch_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly flights per provider, excluding dates with precision coarser than a month."""
    flights = Dataset(spark, data_dir).flights
    monthly_counts = market.launch_cadence(
        flights, ["provider_id"], "month", include_coarse=False, trailing=12
    )
    return monthly_counts.toDF(
        "provider_id", "month_start", "flights", "trailing_12_months"
    )


def vehicle_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's success, partial failure and failure rates and pending launches."""
    return market.reliability(Dataset(spark, data_dir).market, ["config_id"])


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's yearly share of flights and its prior-year share."""
    return _per_provider_and_year(market.market_share, Dataset(spark, data_dir).flights)


def mass_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's yearly share of mass to orbit and the coverage of mass data."""
    data = Dataset(spark, data_dir)
    return _per_provider_and_year(market.mass_share, data.flights, data.details)


def reuse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's yearly share of flights on reused boosters, with data coverage."""
    data = Dataset(spark, data_dir)
    return _per_provider_and_year(market.reuse_rate, data.flights, data.details)


def market_kpis_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, quarterly and yearly shares and reuse rates by provider and vehicle.

    Dates too coarse for a grain are excluded from it.
    """
    data = Dataset(spark, data_dir)
    dimensions = {"provider": "provider_id", "vehicle": "config_id"}
    grains = ("month", "quarter", "year")
    return market.period_kpis(
        data.flights, data.details, dimensions, grains, include_coarse=False
    )


def booster_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reflight counts and turnaround times for each booster."""
    data = Dataset(spark, data_dir)
    return market.booster_turnaround(data.flights, data.details)


def schedule_slip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure schedule slip per provider, relative to each launch's first archived date."""
    data = Dataset(spark, data_dir)
    return market.schedule_slip(
        market.launch_slips(data.landings, data.classes), ["provider_id"]
    )


def rank_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cadence and reliability needed to rank second or third in each past year."""
    return market.rank_thresholds(Dataset(spark, data_dir).flights, (2, 3))


def market_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dashboard metrics for every combination of decade, provider and orbit."""
    data = Dataset(spark, data_dir)
    totals = market.dashboard_totals(data.flights, data.details)
    return data.workspace.save("market_dashboard", totals)


def provider_cadence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast provider flight counts and ranks for the next three years from five-year trends."""
    return models.cadence_forecast(Dataset(spark, data_dir).flights, years_ahead=3)


def provider_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's success, partial failure and failure rates across its vehicles."""
    return market.reliability(Dataset(spark, data_dir).market, ["provider_id"])


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure yearly market concentration, indicating the room left for competitors."""
    return market.market_concentration(Dataset(spark, data_dir).flights)


def program_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flights and reliability per program without double-counting shared flights."""
    data = Dataset(spark, data_dir)
    programs = build_bridge_table(data.details, "launch_id", "program", "program")
    return market.program_summary(data.flights, programs)


def _per_provider_and_year(
    metric_fn: Callable[..., DataFrame], *tables: DataFrame
) -> DataFrame:
    metrics = metric_fn(*tables, ["provider_id"], "year", include_coarse=True)
    return metrics.select(
        year("period_start").alias("launch_year"), *metrics.columns[1:]
    )
