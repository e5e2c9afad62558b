"""Queries that profile the raw source pages and check download completeness."""

from pyspark.sql import DataFrame, SparkSession

from downrange.analysis import downloads, raw_records
from downrange.plans.dataset import Dataset

SAMPLE_SIZE = 100


def record_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each top-level field of the raw records is null or missing."""
    return raw_records.record_null_profile(Dataset(spark, data_dir).landings)


def record_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw field's JSON types and when they were seen, to detect schema drift."""
    return raw_records.record_field_types(Dataset(spark, data_dir).landings)


def rocket_subtrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw record's rocket as a JSON string, with its flight and vehicle IDs."""
    return raw_records.rocket_subtrees(Dataset(spark, data_dir).landings)


def mission_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records missing a mission and those missing only an orbit, per download run."""
    return raw_records.mission_coverage(Dataset(spark, data_dir).landings)


def orbit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the orbit names in the archive by launch count."""
    return raw_records.orbit_frequency(Dataset(spark, data_dir).landings)


def launches_without_attempt_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """List launches that the source does not count as orbital attempts, with their orbits."""
    return raw_records.launches_without_attempt_count(Dataset(spark, data_dir).landings)


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five records in arrival order."""
    return raw_records.first_records(Dataset(spark, data_dir).landings, 5)


def recent_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently flown launches in the archive."""
    return raw_records.recent_launches(
        Dataset(spark, data_dir).landings, SAMPLE_SIZE
    ).drop("pos")


def source_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in the source's latest launches and the catalog's capacity fields."""
    data = Dataset(spark, data_dir)
    return raw_records.source_audit_report(data.landings, data.configs, SAMPLE_SIZE)


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per archived page, per run and overall, alongside the declared totals."""
    return downloads.page_manifest(Dataset(spark, data_dir).landings)


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each download run has all its pages and matches its declared launch count."""
    return downloads.run_completeness(Dataset(spark, data_dir).landings)


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing pages for the downloader, with their names and resume URLs."""
    return downloads.pages_to_refetch(Dataset(spark, data_dir).landings)


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report launches added, updated, skipped or dropped between consecutive download runs."""
    return downloads.run_to_run_changes(Dataset(spark, data_dir).landings)


def quarantined_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid landed pages, with the failure reason and whether the page was ever archived."""
    return downloads.quarantined_landings(Dataset(spark, data_dir).landings)
