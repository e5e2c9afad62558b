"""Tests for market and download metrics, using datasets small enough to verify by hand."""

from datetime import date

import pytest

from downrange import schemas
from downrange.analysis import downloads, loads, market
from downrange.layers.scope import filter_flown
from downrange.layers.silver import to_silver
from tests.support import (
    make_bronze_df,
    make_df,
    make_landing,
    landings,
    make_launch,
    make_page_body,
    collect_sorted_rows,
)

BY_PROVIDER_AND_YEAR = {"by": ["provider_id"], "grain": "year", "include_coarse": True}

# Fields: launch ID, date, date precision, provider ID, status ID, payload masses, booster reuse flags.
LAUNCHES = [
    ("a", "2020-01-10", "Day", "1", "3", [100.0, 200.0], [False, True]),
    ("b", "2020-02-10", "Day", "1", "4", [900.0], [False]),
    ("c", "2020-04-10", "Day", "1", "9", [None, -5.0], [None, False]),
    ("d", "2020-05-10", "Day", "2", "3", [100.0], []),
    ("e", "2020-01-01", "Year", "3", "7", None, None),
    ("f", "2021-03-10", "Day", "2", "3", [0.0], [True]),
    ("g", "2021-03-11", "Day", None, "3", None, None),
    ("h", "2023-03-10", "Day", "1", "3", None, None),
]


@pytest.fixture(scope="module")
def flights(spark):
    rows = (
        make_launch(
            launch_id,
            net=f"{day}T00:00:00Z",
            net_precision_name=precision,
            provider_id=provider_id,
            status_id=status_id,
        )
        for launch_id, day, precision, provider_id, status_id, *_ in LAUNCHES
    )
    return filter_flown(to_silver(make_bronze_df(spark, *rows)))


@pytest.fixture(scope="module")
def details(spark):
    rows = [
        {
            "launch_id": launch_id,
            "payloads": [{"mass": mass} for mass in masses],
            "launcher_stage": [{"reused": reused} for reused in reuse_flags],
        }
        for launch_id, *_, masses, reuse_flags in LAUNCHES
        if masses
    ]
    return make_df(spark, rows, schemas.LAUNCH_DETAILS_SCHEMA)


def test_market_share_is_compared_with_previous_calendar_year(flights):
    shares_df = market.market_share(flights, **BY_PROVIDER_AND_YEAR)
    assert collect_sorted_rows(shares_df) == [
        (date(2020, 1, 1), 1, 3, 5, 0.6, None),
        (date(2020, 1, 1), 2, 1, 5, 0.2, None),
        (date(2020, 1, 1), 3, 1, 5, 0.2, None),
        (date(2021, 1, 1), None, 1, 2, 0.5, 0.0),
        (date(2021, 1, 1), 2, 1, 2, 0.5, 0.2),
        (date(2023, 1, 1), 1, 1, 1, 1.0, None),
    ]


@pytest.mark.parametrize(("include_coarse", "before"), [(False, 1.0), (True, 2 / 3)])
def test_quarterly_share_includes_coarse_dates_only_when_enabled(
    flights, include_coarse, before
):
    shares_df = market.market_share(
        flights, ["provider_id"], "quarter", include_coarse=include_coarse
    )
    q2_df = shares_df.where("period_start = '2020-04-01'")
    assert collect_sorted_rows(q2_df, "share", "previous_share") == [
        (0.5, 0.0),
        (0.5, before),
    ]


def test_mass_share_counts_only_known_mass_of_successful_launches(flights, details):
    assert collect_sorted_rows(
        market.mass_share(flights, details, **BY_PROVIDER_AND_YEAR)
    ) == [
        (date(2020, 1, 1), 1, 2, 1, 0.5, 300.0, 0.75),
        (date(2020, 1, 1), 2, 1, 1, 1.0, 100.0, 0.25),
        (date(2021, 1, 1), None, 1, 0, 0.0, None, None),
        (date(2021, 1, 1), 2, 1, 1, 1.0, 0.0, None),
        (date(2023, 1, 1), 1, 1, 0, 0.0, None, None),
    ]


def test_reuse_rate_excludes_flights_with_unknown_reuse(flights, details):
    assert collect_sorted_rows(
        market.reuse_rate(flights, details, **BY_PROVIDER_AND_YEAR)
    )[:2] == [
        (date(2020, 1, 1), 1, 3, 2, 1, 0.5, 2 / 3),
        (date(2020, 1, 1), 2, 1, 0, 0, None, 0.0),
    ]


def test_tied_providers_share_rank_and_incomplete_year_is_excluded(flights):
    assert collect_sorted_rows(market.rank_thresholds(flights, (1, 2))) == [
        (2020, 1, 1, 3, 2 / 3, 0.6, 3),
        (2020, 2, 2, 1, 1.0, 0.2, 3),
        (2020, 3, 2, 1, 0.0, 0.2, 3),
        (2021, 2, 1, 1, 1.0, 0.5, 1),
    ]


def test_schedule_slip_is_measured_from_first_planned_to_actual_date(spark):
    def make_record(
        launch_id: str, updated_month: int, launch_day: int, status: int
    ) -> dict:
        return {
            "id": launch_id,
            "last_updated": f"2026-0{updated_month}-01T00:00:00Z",
            "net": f"2026-05-{launch_day}T00:00:00Z",
            "status": {"id": status},
            "rocket": {"configuration": {"id": 1}},
        }

    planned_records = [make_record(launch_id, 1, 12, 1) for launch_id in "abce"] + [
        make_record("a", 2, 30, 1)
    ]
    flown_records = [
        make_record(launch_id, 6, day, 3)
        for launch_id, day in zip("abcd", (22, 10, 13, 28))
    ]
    pages_df = landings(
        spark,
        make_landing(1, make_page_body(*flown_records)),
        make_landing(2, make_page_body(*planned_records)),
    )
    classes_df = make_df(
        spark,
        [{"config_id": "1", "vehicle_class": "orbital"}],
        schemas.CLASSIFICATION_SCHEMA,
    )
    summary_df = market.schedule_slip(
        market.launch_slips(pages_df, classes_df), ["config_id"]
    )
    assert collect_sorted_rows(summary_df) == [("1", 3, 1, 1 / 3, 3.0, 1.0, 10)]


def test_run_completeness_detects_gap_masked_by_duplicate_record(spark):
    pages_df = landings(
        spark,
        make_landing(1, make_page_body({"id": "a"}, {"id": "b"}, count=3, next="more")),
        make_landing(3, make_page_body({"id": "b"}, count=3)),
        make_landing(1, make_page_body({"id": "a"}), date="20260201"),
    )
    assert collect_sorted_rows(downloads.run_completeness(pages_df)) == [
        ("launches", "20260101", 3, 2, 3, 3, 1, 1, True, False),
        ("launches", "20260201", 1, 1, 1, 1, 0, 0, True, True),
    ]


def test_missing_launch_is_marked_skipped_if_it_reappears(spark):
    runs = {
        "20260101": {"same": "t1", "moved": "t1", "missed": "t1", "dropped": "t1"},
        "20260102": {"same": "t1", "moved": "t2", "new": None},
        "20260103": {"same": "t1", "moved": "t2", "new": None, "missed": "t1"},
    }
    pages = (
        make_landing(
            1,
            make_page_body(
                *(
                    {"id": launch_id, "last_updated": versions[launch_id]}
                    for launch_id in versions
                )
            ),
            date=ingest_date,
        )
        for ingest_date, versions in runs.items()
    )
    changes_df = downloads.run_to_run_changes(landings(spark, *pages))
    assert collect_sorted_rows(
        changes_df, "ingest_date", "launch_id", "change_type"
    ) == [
        ("20260102", "dropped", "gone"),
        ("20260102", "missed", "skipped"),
        ("20260102", "moved", "revised"),
        ("20260102", "new", "added"),
        ("20260103", "missed", "returned"),
    ]


def test_lineage_traces_bronze_row_to_best_matching_raw_record(spark):
    records = [
        {"id": "a", "name": "Earlier"},
        {"id": "a", "pad": {"id": 17}},
        {"id": "b", "name": "Raw", "slug": "raw"},
    ]
    bronze_df = make_bronze_df(
        spark,
        make_launch("a", None, pad_id="17.0"),
        make_launch("b", None, name="Altered"),
        make_launch("c"),
        make_launch("d", source_file="launches_20260101_page002.json"),
    )
    lineage_df = loads.trace_lineage(
        bronze_df, landings(spark, make_landing(1, make_page_body(*records)))
    )
    assert collect_sorted_rows(
        lineage_df, "launch_id", "verdict", "differing_columns"
    ) == [
        ("a", "match", []),
        ("b", "differs", ["name", "slug"]),
        ("c", "record_not_found", None),
        ("d", "page_not_archived", None),
    ]
