"""Queries on the vehicle catalog and on the curated classification."""

from pyspark.sql import DataFrame, SparkSession

from downrange.analysis import identity, vehicles
from downrange.jobs import curation
from downrange.layers import classification
from downrange.plans.dataset import Dataset
from downrange.session import materialize
from downrange.sources.sheets import write_worksheet


def load_vehicle_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog with one current record per vehicle."""
    dataset = Dataset(spark, data_dir)
    curation.load_catalog(dataset.configs, dataset.workspace)
    return dataset.workspace.read("vehicle_catalog")


def capacity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of capacity and apogee in the downloaded catalog."""
    return vehicles.capacity_profile(Dataset(spark, data_dir).configs)


def capacity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog records with missing or zero capacity, with context for review."""
    return vehicles.capacity_gaps(Dataset(spark, data_dir).configs)


def flown_without_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles that have staged launches but no capacity in their catalog record."""
    dataset = Dataset(spark, data_dir)
    return vehicles.flown_without_capacity(dataset.staged, dataset.configs)


def top_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 vehicles by staged row count."""
    return vehicles.top_configs(Dataset(spark, data_dir).staged, 15)


def classification_worksheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CSV worksheet used to classify launched vehicles."""
    dataset = Dataset(spark, data_dir)
    worksheet = materialize(
        classification.seed_worksheet(dataset.staged, dataset.configs)
    )
    write_worksheet(worksheet, dataset.workspace.path("worksheet"))
    return worksheet


def load_review_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from the review sheets and quarantine invalid ones."""
    dataset = Dataset(spark, data_dir)
    curation.load_review_sheets(dataset.tables.read("review_sheets"), dataset.workspace)
    return dataset.workspace.read("class_reviews").drop("returned_at", "record_no")


def apply_class_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the review sheets and return the market impact of each class change."""
    dataset = Dataset(spark, data_dir)
    records = classification.parse_review_sheets(dataset.tables.read("review_sheets"))
    changes = curation.apply_reviews(
        materialize(records).where("defect is null"), dataset.classes, dataset.workspace
    )
    return classification.market_impact(changes, dataset.launches)


def unclassified_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return launched vehicles excluded from the market because they have no valid class."""
    dataset = Dataset(spark, data_dir)
    return vehicles.unclassified_configs(dataset.launches, dataset.classes)


def class_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles whose recorded orbits conflict with their curated class."""
    dataset = Dataset(spark, data_dir)
    return vehicles.class_orbit_conflicts(dataset.launches, dataset.classes)


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize vehicles, launches and capacity data by vehicle class."""
    dataset = Dataset(spark, data_dir)
    return vehicles.class_summary(dataset.launches, dataset.classes)


def vehicle_class_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a suggested class for every launched vehicle, flagging the uncertain ones."""
    dataset = Dataset(spark, data_dir)
    curation.write_class_suggestions(
        dataset.launches, dataset.configs, dataset.classes, dataset.workspace
    )
    return dataset.workspace.read("class_suggestions")


def duplicate_config_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names shared by multiple catalog ids, including spelling variants."""
    return vehicles.duplicate_config_names(Dataset(spark, data_dir).configs)


def config_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalog id with a duplicate name, regardless of how many ids share it."""
    return vehicles.configs_with_duplicate_names(Dataset(spark, data_dir).configs)


def catalog_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each vehicle's catalog launch counts against the loaded launches."""
    dataset = Dataset(spark, data_dir)
    return vehicles.catalog_count_reconciliation(dataset.launches, dataset.configs)


def vehicle_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disjoint groups of vehicles linked by family or name."""
    return identity.lineage_groups(Dataset(spark, data_dir).configs)


def vehicle_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose merges for catalog records that appear to describe the same vehicle."""
    dataset = Dataset(spark, data_dir)
    return identity.merge_proposals(dataset.configs, dataset.launches)


def load_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated classification as a CSV seed and reload it with an explicit schema."""
    dataset = Dataset(spark, data_dir)
    write_worksheet(dataset.classes, dataset.workspace.path("seed"))
    curation.seed_classes(dataset.workspace.path("seed"), dataset.workspace)
    return dataset.workspace.read("vehicle_classes")
