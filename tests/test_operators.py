"""Test the generic operators against plain Python reference implementations."""

import random
import statistics
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from downrange.operators import dedupe, joins
from downrange.operators.components import find_components_by_label
from downrange.operators.ordered import SLICE, Slices, with_running_columns
from downrange.operators.profiling import column_cardinality
from downrange.operators.rules import Checks
from downrange.operators.sampling import stratified_sample
from downrange.operators.summaries import summarize_histogram
from downrange.operators.upsert import classify_changes, apply_changes
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_columns_carry_across_slice_boundaries(spark, like_a_cluster, keys):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, "hot", f"cold {rng.randrange(40)}"]),
            i,
            rng.choice([None, i]),
        )
        for i in range(900)
    ]
    value_col = col("value")
    result_df = with_running_columns(
        make_df(spark, rows, "key string, at int, value int"),
        keys,
        ["at"],
        number="number",
        sums={"total": col("at")},
        previous={"before": value_col},
        following={"after": value_col},
    )

    def get_partition_key(row):
        return str(row[0]) if keys else ""

    expected = []
    for _, partition_rows in groupby(
        sorted(rows, key=get_partition_key), get_partition_key
    ):
        _, positions, values = zip(*partition_rows)
        row_numbers = range(1, len(positions) + 1)
        expected += zip(
            positions,
            row_numbers,
            accumulate(positions),
            (None, *values),
            (*values[1:], None),
        )
    assert collect_sorted_rows(
        result_df, "at", "number", "total", "before", "after"
    ) == sorted(expected)


def test_slices_are_balanced_when_key_and_time_are_skewed(spark, like_a_cluster):
    df = spark.range(24_000).selectExpr(
        "if(id % 3 = 0, -1, id) as key", "0 as time", "id"
    )
    sizes = dict(
        collect_sorted_rows(
            Slices.cut(df, ["key"], ["time", "id"]).rows.groupBy(SLICE).count()
        )
    )
    assert max(sizes.values()) < 24_000 / 8 * 1.5


@pytest.mark.parametrize(("max_keys", "lone_keys"), [(0, []), (1, [("b",), ("c",)])])
def test_deduplication_result_is_independent_of_broadcast_limit(
    spark, monkeypatch, max_keys, lone_keys
):
    monkeypatch.setattr(dedupe, "MAX_BROADCAST_KEYS", max_keys)
    df = make_df(
        spark,
        [("a", 1), ("a", 2), ("a", 2), ("b", None), ("c", 5)],
        "key string, at int",
    )
    unique_df, candidates_df = dedupe.split_duplicate_candidates(df, "key")
    assert collect_sorted_rows(unique_df, "key") == lone_keys
    deduped_df = unique_df.union(dedupe.latest_per_key(candidates_df, ["key"], "at"))
    assert collect_sorted_rows(deduped_df) == [("a", 2), ("b", None), ("c", 5)]


@pytest.mark.parametrize(("words", "passing"), [(1, 1000), (joins.FILTER_WORDS, 500)])
def test_split_by_keys_preserves_rows_when_filter_is_saturated(
    spark, monkeypatch, words, passing
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys = [(None,), *((n,) for n in range(1000))]
    df = make_df(spark, keys * 2, "key int")
    keys_df = make_df(spark, keys[:501] * 2, "key int")
    unmatched_df, candidates_df = joins.split_by_keys(df, keys_df, "key")
    assert collect_sorted_rows(candidates_df) == sorted(keys[1 : passing + 1] * 2)
    assert_same_rows(unmatched_df.union(candidates_df), df)


versions = st.none() | st.sampled_from(["t1", "t2", "t3"])


@given(
    stored=st.lists(
        st.tuples(st.none() | st.sampled_from("abcdef"), versions), min_size=8
    ),
    offered=st.dictionaries(st.sampled_from("abcdefgh"), versions, min_size=4),
)
@example(stored=[], offered={})
@example(
    stored=[("a", "t1"), ("a", "t3"), ("a", None), (None, "t1")], offered={"a": "t2"}
)
def test_upsert_evaluates_each_target_row_independently(spark, stored, offered):
    base_schema = "key string, version string"
    target_df = make_df(
        spark, [(*row, "kept") for row in stored], f"{base_schema}, old string"
    )
    source_df = make_df(
        spark, [(*row, "new") for row in offered.items()], f"{base_schema}, new string"
    )
    changes_df = classify_changes(target_df, source_df, "key", col("version"))
    merged_df = apply_changes(target_df, changes_df, "key", col("version"))
    expected = [
        (
            (key, offered[key], None, "new", "update")
            if version and offered.get(key) and offered[key] > version
            else (key, version, "kept", None, None)
        )
        for key, version in stored
    ]
    new_keys = offered.keys() - dict(stored)
    expected += [(key, offered[key], None, "new", "insert") for key in new_keys]
    assert Counter(collect_sorted_rows(merged_df)) == Counter(expected)


def test_shuffled_chain_and_hot_label_each_form_one_component(spark):
    chain = random.Random(5).sample(range(200), 200)
    labels = [
        (node, f"link {i}") for i, edge in enumerate(pairwise(chain)) for node in edge
    ]
    labels += [(node, "hot") for node in range(1000, 1300)] + [(5000, "alone")] * 2
    components = dict(
        collect_sorted_rows(
            find_components_by_label(make_df(spark, labels, "id bigint, label string"))
        )
    )
    assert components == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(1001, 1300), 1000
    )


def test_connected_components_converge_on_long_chain(spark):
    labels_df = spark.range(20_000).selectExpr(
        "id", "explode(array(id, id + 1)) as label"
    )
    assert collect_sorted_rows(
        find_components_by_label(labels_df).groupBy("group_id").count()
    ) == [(0, 19_999)]


def test_connected_components_of_random_graph(spark):
    rng = random.Random(8)
    labels = [(rng.randrange(150), rng.randrange(150)) for _ in range(190)]
    min_id_by_node = {node: node for node, _ in labels}
    for _ in labels:
        min_id_by_label = {}
        for node, label in labels:
            min_id_by_label[label] = min(
                min_id_by_label.get(label, node), min_id_by_node[node]
            )
        for node, label in labels:
            min_id_by_node[node] = min(min_id_by_node[node], min_id_by_label[label])
    components = collect_sorted_rows(
        find_components_by_label(make_df(spark, labels, "id bigint, label bigint"))
    )
    assert components == sorted(
        (node, min_id) for node, min_id in min_id_by_node.items() if min_id != node
    )


def test_histogram_median(spark):
    rng = random.Random(2)
    bins = [
        (key, value, rng.choice([0, 0, 1, 2]))
        for key in range(60)
        for value in (-3, 0, 1, 8)
    ]
    histogram_df = make_df(spark, bins, "key int, value int, n bigint")
    for key, median in collect_sorted_rows(
        summarize_histogram(histogram_df, ["key"], "value", "n")
    ):
        values = [
            value for bin_key, value, n in bins if bin_key == key for _ in range(n)
        ]
        assert median == (statistics.median(values) if values else None)


def test_cardinality_estimates(spark):
    df = spark.range(50_000).selectExpr(
        "string(id) as unique",
        "if(id % 2 = 0, string(id % 14000), null) as sparse",
        "element_at(array('', '17', '17.0'), int(id % 3) + 1) as few",
        "string(null) as void",
    )
    assert collect_sorted_rows(column_cardinality(df)) == [
        ("few", 50_000, 0, 3),
        ("sparse", 50_000, 25_000, pytest.approx(7_000, rel=0.05)),
        ("unique", 50_000, 0, pytest.approx(48_750, abs=1_250)),
        ("void", 50_000, 50_000, 0),
    ]


def test_stratified_sample_is_exact_deterministic_and_unbiased(spark, like_a_cluster):
    df = spark.range(8_022).selectExpr(
        "case when id < 8000 then 1 when id < 8021 then 2 end as stratum", "id"
    )
    sample_df = stratified_sample(df, "stratum", "id", one_in=20)
    assert collect_sorted_rows(
        sample_df, "stratum", "draw_no", "stratum_rows", "weight"
    ) == [
        (None, 1, 1, 1.0),
        *((1, draw_no, 8000, 20.0) for draw_no in range(1, 401)),
        (2, 1, 21, 10.5),
        (2, 2, 21, 10.5),
    ]
    assert_same_rows(
        stratified_sample(df.repartition(3), "stratum", "id", one_in=20), sample_df
    )
    assert sample_df.where("id < 4000").count() == pytest.approx(200, abs=40)


@pytest.mark.parametrize(("max_bytes", "joins"), [(1000, 1), (0, 2)])
def test_foreign_key_checks_share_joins(
    spark, like_a_cluster, monkeypatch, max_bytes, joins
):
    monkeypatch.setattr("downrange.operators.upsert.MAX_BROADCAST_BYTES", max_bytes)
    df = make_df(
        spark, [("a", 0, 5), ("b", 5, None), ("c", 5, 9)], "key string, x int, y int"
    )
    checks = Checks(df, "key").not_null("y")
    for rule, column, parent_count in (
        ("x_small", "x", 3),
        ("y_small", "y", 7),
        ("y_known", "y", 99),
    ):
        checks = checks.foreign_key(rule, column, spark.range(parent_count))
    violations_df = checks.violations()
    assert get_physical_plan(violations_df).count("Join ") == joins
    assert collect_sorted_rows(violations_df, "rule_name", "row_key") == [
        ("x_small", "b"),
        ("x_small", "c"),
        ("y_not_null", "b"),
        ("y_small", "c"),
    ]


@pytest.mark.parametrize(("n", "step"), [(1000, "WindowGroupLimit"), (1001, SLICE)])
def test_nth_per_key_avoids_shuffling_hot_key_to_one_partition(spark, n, step):
    df = spark.range(4000).selectExpr("least(id % 3, 1) as key", "id")
    result_df = dedupe.nth_per_key(df, ["key"], ["id"], n)
    assert step in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == [(0, 3 * (n - 1)), (1, n + (n - 1) // 2)]
