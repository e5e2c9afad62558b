"""Determine which launches are in scope for the Earth orbital market.

Scope is based on the vehicle's curated class rather than the recorded orbit: some providers rarely
publish orbits, so filtering on orbit would drop their market share. The recorded orbit can only
exclude a launch, when it is suborbital. A non-Earth pad also excludes a launch when the celestial
body is available.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

# Valid values of `vehicle_class`.
VEHICLE_CLASSES = ("orbital", "suborbital", "non_earth_launch", "not_a_launch_vehicle")

# Source orbit names that need special handling.
SUBORBITAL = "Suborbital"
UNKNOWN_ORBIT = "Unknown"

EARTH = "Earth"


def accepted_class() -> Column:
    """Return `vehicle_class` if it exactly matches a valid class, otherwise null."""
    return when(col("vehicle_class").isin(*VEHICLE_CLASSES), col("vehicle_class"))


def flew_suborbital() -> Column:
    """Return whether the launch is recorded as suborbital. False if the orbit is null."""
    return col("orbit_name").eqNullSafe(SUBORBITAL)


def flew_to_orbit() -> Column:
    """Return whether the recorded orbit is known and not suborbital. Never null."""
    return coalesce(~col("orbit_name").isin(SUBORBITAL, UNKNOWN_ORBIT), lit(False))


def is_non_earth_launch(launches: DataFrame) -> Column:
    """Return whether the pad is not on Earth. False if `celestial_body` is null or absent."""
    if "celestial_body" not in launches.columns:
        return lit(False)
    return col("celestial_body").isNotNull() & (col("celestial_body") != EARTH)


def orbital_vehicles(vehicle_classes: DataFrame) -> DataFrame:
    """Return the `config_id` of every vehicle classified as orbital."""
    return vehicle_classes.where(col("vehicle_class") == "orbital").select("config_id")


def market_scope(launches: DataFrame, vehicle_classes: DataFrame) -> DataFrame:
    """Add `vehicle_class`, `in_scope` and `scope_reason` to every launch.

    The classification table grows with the data, so it has no broadcast hint. Spark broadcasts it
    while it is small, and otherwise splits the partitions skewed by frequently flown vehicles.
    """
    vehicle_class = accepted_class()
    reason = (
        when(is_non_earth_launch(launches), "non_earth_pad")
        .when(vehicle_class.isNull(), "unclassified")
        .when((vehicle_class == "orbital") & flew_suborbital(), "suborbital_override")
        .otherwise(vehicle_class)
    )
    joined = launches.join(
        vehicle_classes.select("config_id", "vehicle_class"), "config_id", "left"
    )
    return joined.select(
        *launches.columns,
        "vehicle_class",
        (reason == "orbital").alias("in_scope"),
        reason.alias("scope_reason"),
    )


def market_launches(launches: DataFrame, vehicle_classes: DataFrame) -> DataFrame:
    """Return the launches that `market_scope` marks as in scope, regardless of status."""
    return eligible_launches(launches).join(
        orbital_vehicles(vehicle_classes), "config_id", "semi"
    )


def eligible_launches(launches: DataFrame) -> DataFrame:
    """Return the launches that are in scope provided their vehicle is classified as orbital."""
    return launches.where(~flew_suborbital() & ~is_non_earth_launch(launches))


def with_class_conflicts(scoped: DataFrame) -> DataFrame:
    """Flag `market_scope` rows whose celestial body conflicts with the curated vehicle class."""
    vehicle_class = col("vehicle_class")
    conflict = (
        is_non_earth_launch(scoped) & vehicle_class.isin("orbital", "suborbital")
    ) | ((col("celestial_body") == EARTH) & (vehicle_class == "non_earth_launch"))
    return scoped.withColumn("class_conflict", coalesce(conflict, lit(False)))


def filter_flown(launches: DataFrame) -> DataFrame:
    """Keep launches with a known outcome and a launch time. Those in scope count as flights."""
    return launches.where("is_outcome_known and net is not null")
