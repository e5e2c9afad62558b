"""Vehicle class suggestions from a classifier trained on the curated labels.

The model is naive Bayes over a few bucketed features per vehicle. It is fitted from counts, so
training takes one pass and the result is deterministic regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    avg,
    ceil,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    log,
    right,
    signum,
    struct,
    try_divide,
    when,
)

from downrange.layers.catalog import enrich_configs
from downrange.layers.scope import (
    VEHICLE_CLASSES,
    accepted_class,
    flew_suborbital,
    flew_to_orbit,
)
from downrange.operators.joins import join_lookup
from downrange.operators.profiling import sum_or_zero
from downrange.session import materialize

REVIEW_CONFIDENCE_THRESHOLD = 0.8
# Labelled vehicles whose id ends in one of these digits are held out from training.
HOLDOUT_ID_SUFFIXES = ("0", "5")

# Most vehicles are orbital. Tempering the prior lets minority classes still be predicted.
_PRIOR_POWER = 0.5
# Smoothing pseudocount per class, weighted by each feature's overall training frequency.
_SMOOTHING = 2.0


def build_vehicle_features(launches: DataFrame, configs: DataFrame) -> DataFrame:
    """Build categorical features (`facts`) per launched vehicle from flight and catalog data."""
    orbit_counts = (
        launches.groupBy("config_id", "orbit_name")
        .count()
        .where("config_id is not null")
    )
    orbital = col("orbital")
    suborbital = col("suborbital")
    flight_stats = orbit_counts.groupBy("config_id").agg(
        sum_or_zero(when(flew_to_orbit(), col("count"))).alias("orbital"),
        sum_or_zero(when(flew_suborbital(), col("count"))).alias("suborbital"),
        F.max(when(flew_to_orbit(), struct("count", "orbit_name"))).alias("usual"),
    )
    # Five buckets for the suborbital share: 0, (0, 1/3], (1/3, 2/3], (2/3, 1) and 1.
    suborbital_share = try_divide(suborbital, orbital + suborbital)
    features = {
        "suborbital_share": ceil(suborbital_share * 3) + floor(suborbital_share),
        "usual_orbit": when(orbital > suborbital, col("usual.orbit_name")),
        "capacity": signum(greatest("leo_capacity", "gto_capacity", lit(0.0))),
        "apogee": _log_bucket(col("apogee")),
        "launch_mass": _log_bucket(col("launch_mass")),
    }
    tokens = (
        concat(lit(f"{name}="), value.cast("string"))
        for name, value in features.items()
    )
    spec_columns = ("leo_capacity", "gto_capacity", "apogee", "launch_mass")
    return enrich_configs(flight_stats, configs, *spec_columns).select(
        "config_id", array_compact(array(*tokens)).alias("facts")
    )


def suggest_classes(
    launches: DataFrame, configs: DataFrame, classes: DataFrame
) -> DataFrame:
    """Predict a class and confidence for each launched vehicle, fitting only the `train` split."""
    data_split = (
        when(col("label").isNull(), "unlabelled")
        .when(right("config_id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES), "holdout")
        .otherwise("train")
    )
    vehicles = materialize(
        build_vehicle_features(launches, configs)
        .join(_select_labels(classes), "config_id", "left")
        .withColumn("data_split", data_split)
    )
    train = vehicles.where("data_split = 'train'")
    count_exprs = [
        count_if(col("label") == name).alias(name) for name in VEHICLE_CLASSES
    ]
    class_sizes = train.agg(*count_exprs).first().asDict()
    base_rate = col("vehicles") / max(sum(class_sizes.values()), 1)
    # Cast to decimal so that sums are exact and independent of aggregation order.
    log_likelihoods = {
        name: log((col(name) + base_rate * _SMOOTHING) / (n + _SMOOTHING)).cast(
            "decimal(18, 12)"
        )
        for name, n in class_sizes.items()
    }
    model = (
        train.select("label", explode("facts").alias("fact"))
        .groupBy("fact")
        .agg(count("*").alias("vehicles"), *count_exprs)
        .withColumns(log_likelihoods)
    )
    class_scores = (
        exp(sum_or_zero(name)) * (n + 0.01) ** _PRIOR_POWER
        for name, n in class_sizes.items()
    )
    scored = (
        vehicles.select("config_id", "data_split", explode_outer("facts").alias("fact"))
        .transform(join_lookup, model, ["fact"], "left")
        .groupBy("config_id", "data_split")
        .agg(array(*class_scores).alias("odds"))
    )
    max_score = array_max("odds")
    suggested_class = lit(list(VEHICLE_CLASSES))[array_position("odds", max_score) - 1]
    confidence = max_score / aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    return scored.select(
        "config_id",
        "data_split",
        suggested_class.alias("suggested_class"),
        confidence.alias("confidence"),
        (confidence < REVIEW_CONFIDENCE_THRESHOLD).alias("needs_review"),
    )


def holdout_recall(suggestions: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute recall for each curated class on the holdout split."""
    return (
        suggestions.where("data_split = 'holdout'")
        .join(_select_labels(classes), "config_id")
        .groupBy(col("label").alias("vehicle_class"))
        .agg(
            count("*").alias("vehicles"),
            avg((col("suggested_class") == col("label")).cast("int")).alias("recall"),
        )
    )


def _select_labels(classes: DataFrame) -> DataFrame:
    return classes.select("config_id", accepted_class().alias("label"))


def _log_bucket(value: Column) -> Column:
    """Return the base-3 logarithmic bucket, or null if the value is null or not positive."""
    return floor(log(3.0, value))
