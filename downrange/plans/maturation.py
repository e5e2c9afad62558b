"""Queries on reliability growth and cadence ramp-up for new vehicles."""

from pyspark.sql import DataFrame, SparkSession

from downrange.analysis import identity, maturation, models
from downrange.layers.catalog import family_bridge
from downrange.plans.dataset import Dataset


def flight_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all market launches, with a per-vehicle flight number for those that have flown."""
    return maturation.flight_numbers(Dataset(spark, data_dir).market)


def maturation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's cumulative reliability by flight, with a 95% interval."""
    return maturation.maturation_curve(Dataset(spark, data_dir).flights)


def family_maturation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative reliability by flight at both the family and vehicle level."""
    data = Dataset(spark, data_dir)
    return maturation.unit_maturation_curve(
        data.flights, family_bridge(data.configs), "family"
    )


def reliability_by_flight_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by flight number across all vehicles."""
    return maturation.reliability_by_flight(Dataset(spark, data_dir).flights)


def cadence_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's cadence growth since debut. Coarse dates are included and flagged."""
    return maturation.cadence_ramp(
        Dataset(spark, data_dir).flights, include_coarse=True
    )


def approx_flight_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time between a vehicle's flights, by prior outcome and decade."""
    return maturation.flight_gap_quantiles(Dataset(spark, data_dir).flights)


def survival_to_first_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of vehicles with no success yet, by number of flights."""
    data = Dataset(spark, data_dir)
    cohort = maturation.survival_cohort(data.launches, data.classes, data.configs)
    return maturation.survival_curve(data.flights, cohort, successes=1)


def focus_vs_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the newest vehicle to reach ten flights with all others, by flight number."""
    return maturation.focus_vs_field(Dataset(spark, data_dir).flights)


def maturation_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how quickly vehicles reached a first success across debut decades."""
    return maturation.maturation_by_era(Dataset(spark, data_dir).flights)


def new_vehicle_first_three_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each vehicle's first three years as a market entry benchmark."""
    data = Dataset(spark, data_dir)
    return maturation.early_year_metrics(data.flights, data.classes, years=3)


def pooled_reliability_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's reliability, shrinking small samples toward the fleet-wide rate."""
    return models.pooled_reliability(Dataset(spark, data_dir).flights)


def reliability_growth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the odds of success by flight number, controlling for debut era."""
    return models.reliability_growth(Dataset(spark, data_dir).flights)


def maturity_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model whether newer vehicles and experienced providers reach a first success sooner."""
    return models.maturity_hazard(Dataset(spark, data_dir).flights)


def lineage_maturation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative reliability by flight per vehicle lineage, counting each flight once."""
    data = Dataset(spark, data_dir)
    lineage_members = identity.lineage_groups(data.configs).selectExpr(
        "string(id) as config_id", "group_id as lineage_id"
    )
    return maturation.unit_maturation_curve(data.flights, lineage_members, "lineage")


def lift_class_entry_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the early cadence, market share and reliability of new vehicles by lift class."""
    return maturation.entry_benchmark(new_vehicle_first_three_years(spark, data_dir))
