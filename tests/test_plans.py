"""Test the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from downrange.layers.bronze import get_latest_rows
from downrange.layers.pages import parse_sound_pages
from downrange.layers.scope import market_launches
from downrange.layers.staging import flatten_pages
from downrange.operators.joins import join_lookup
from downrange.operators.ordered import with_running_columns
from downrange.plans import market, source
from downrange.plans.dataset import Dataset
from downrange.session import session_settings
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        source.first_records,
        source.mission_coverage,
        source.page_manifest,
        market.schedule_slip,
    ],
)
def test_each_page_is_parsed_once(spark, sample_dir, query):
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        assert get_physical_plan(query(spark, sample_dir)).count("parseJson") == 1


def test_flattening_parses_once_and_does_not_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        flatten_pages(parse_sound_pages(Dataset(spark, sample_dir).landings))
    )
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


def test_launches_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(get_latest_rows(Dataset(spark, sample_dir).bronze))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_unique_launch_scan_uses_column_pruning_and_filter_pushdown(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(market.vehicle_reliability(spark, sample_dir))
    pruned_schema = (
        "struct<launch_id:string,status_id:string,config_id:string,orbit_name:string>"
    )
    assert re.search(
        rf"PushedFilters: .*orbit_name,Suborbital.* ReadSchema: {pruned_schema}", plan
    )


def test_bronze_is_scanned_once_above_broadcast_limit(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("downrange.operators.dedupe.MAX_BROADCAST_KEYS", 0)
    plan = get_physical_plan(Dataset(spark, sample_dir).launches)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_running_columns_shuffle_input_rows_once(spark):
    plan = get_physical_plan(
        with_running_columns(spark.range(1000), [], ["id"], number="place")
    )
    assert plan.partition("BroadcastExchange")[0].count("Exchange") == 1


@pytest.fixture
def skewed_launches(spark):
    """Yield launches where a third share one vehicle, with Spark's size thresholds scaled down."""
    scaled_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "400KB",
    }
    with session_settings(spark, scaled_conf):
        yield spark.range(0, 90_000, numPartitions=8).selectExpr(
            "string(if(id % 3 = 0, 1, id)) as config_id",
            "sha2(string(id), 256) as orbit_name",
        )


def test_vehicle_class_join_splits_skewed_partition(spark, skewed_launches):
    classes_df = spark.range(90_000).selectExpr(
        "string(id) config_id", "'orbital' vehicle_class"
    )
    market_df = market_launches(skewed_launches, classes_df)
    vehicles_df = market_df.groupBy("config_id").agg(F.max("orbit_name"))
    vehicles_df.collect()
    assert "skew=true" in get_physical_plan(vehicles_df)


def test_join_with_own_aggregate_splits_skewed_partition(skewed_launches):
    counts_df = skewed_launches.groupBy("config_id").count()
    joined_df = join_lookup(skewed_launches, counts_df, ["config_id"])
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)
