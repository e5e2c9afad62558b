import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, format_string, lit, parse_json

from downrange.functions import documents, page_names, statistics, times
from downrange.functions.outcomes import is_outcome_known, outcome_of
from downrange.functions.text import id_as_text, id_digits, normalize_name
from tests.support import make_df, collect_sorted_rows


def apply(spark, column_fn, values, data_type="string") -> dict:
    input_df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        collect_sorted_rows(
            input_df.select("value", column_fn(col("value")).alias("result"))
        )
    )


def test_parses_only_valid_iso_timestamps_with_timezone(spark, like_a_cluster):
    expected = {
        "1957-10-04T19:28:34Z": datetime(1957, 10, 4, 19, 28, 34),
        "2020-12-31T22:00:00.25-05:00": datetime(2021, 1, 1, 3, 0, 0, 250_000),
        "2024-02-29T00:00:00.1234567Z": datetime(2024, 2, 29, 0, 0, 0, 123_456),
        "2023-02-29T00:00:00Z": None,
        "2023-01-01T24:00:00Z": None,
        "2023-01-01T00:00Z": None,
        "2023-01-01T00:00:00": None,
        "2023-01-01 00:00:00Z": None,
        "2023-01-01T00:00:00Z\n": None,
        "2023": None,
        "soon": None,
        None: None,
    }
    assert apply(spark, times.parse_instant, expected) == expected


def test_year_and_decade_use_utc(spark, like_a_cluster):
    def extract_year_and_decade(text):
        timestamp = times.parse_instant(text)
        return array(times.utc_year(timestamp), times.utc_decade(timestamp))

    expected = {
        "1969-12-31T23:59:59.9Z": [1969, 1960],
        "1969-12-31T20:00:00-05:00": [1970, 1970],
    }
    assert apply(spark, extract_year_and_decade, expected) == expected


def test_parses_compact_dates(spark):
    expected = {
        "20240229": date(2024, 2, 29),
        "20230229": None,
        "2024-02-29": None,
        "2024": None,
    }
    assert apply(spark, times.parse_compact_date, expected) == expected


def test_unrecognized_precisions_are_coarse(spark):
    expected = {
        "Second": False,
        "Month": False,
        "Quarter": True,
        "Week": True,
        None: True,
    }
    assert (
        apply(spark, lambda precision: times.is_coarse(precision, "month"), expected)
        == expected
    )
    with pytest.raises(ValueError, match="grain"):
        times.is_coarse(lit("Day"), "week")


def test_normalizes_ids(spark):
    expected = {
        "17": "17",
        "17.0": "17",
        "017": "017",
        "17.00": None,
        "": None,
        "9" * 19: None,
    }
    assert apply(spark, id_digits, expected) == expected
    assert apply(spark, id_as_text, ["17.0", "n/a", "1.05"]) == {
        "17.0": "17",
        "n/a": "n/a",
        "1.05": "1.05",
    }


def test_normalize_name_changes_only_case_and_separators(spark):
    expected = {
        "Heron X": "heron x",
        "_heron -x ": "heron x",
        "HÉRON X+": "héron x+",
        "--": "",
    }
    assert apply(spark, normalize_name, expected) == expected


def test_maps_status_ids_to_outcomes(spark):
    expected = {
        3: "success",
        9: "success",
        4: "failure",
        7: "partial_failure",
        6: "pending",
    }
    expected |= {10: "unknown", None: "unknown"}
    assert apply(spark, outcome_of, expected, "bigint") == expected
    is_known_by_status = apply(spark, is_outcome_known, expected, "bigint")
    assert is_known_by_status == {status: status in (3, 4, 7, 9) for status in expected}


def test_page_names_round_trip_through_parse_and_format(spark):
    names = ["launches_20260811_page007.json", "a-b_20260811_page1000.json"]
    round_tripped = apply(
        spark,
        lambda name: page_names.format_page_name(
            *page_names.parse_page_name(name).values()
        ),
        names,
    )
    assert round_tripped == {name: name for name in names}


def test_infers_json_types_from_literal_syntax(spark):
    def infer_json_type(text):
        parsed = parse_json(
            documents.escape_numbers(format_string('{"key": %s}', text))
        )
        return documents.json_type(documents.member_types(parsed)["key"])

    expected = {"5": "integer", "9" * 25: "integer", "5.0": "float", "5e0": "float"}
    expected |= {
        "1234567890123456789.0": "float",
        "-" + "1" * 40: "integer",
        '"1e400"': "string",
    }
    expected |= {
        '"5"': "string",
        "null": "null",
        "true": "boolean",
        "[]": "array",
        "{}": "object",
    }
    assert apply(spark, infer_json_type, expected) == expected


def test_gamma_functions(spark):
    points = [0.01, 0.5, 1.0, 7.3, 1000.0, 1e9]
    for x, value in apply(spark, statistics.log_gamma, points, "double").items():
        assert value == pytest.approx(math.lgamma(x), rel=1e-12, abs=1e-10)
    assert apply(spark, statistics.digamma, [1.0], "double")[1.0] == pytest.approx(
        -0.5772156649015329, abs=1e-10
    )
    assert apply(spark, statistics.trigamma, [0.5], "double")[0.5] == pytest.approx(
        math.pi**2 / 2, abs=1e-10
    )
