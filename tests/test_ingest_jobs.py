"""Tests for the archive, flatten and backfill jobs. Malformed page bodies are synthetic."""

from pathlib import Path

import pytest

from downrange.analysis.raw_records import rocket_subtrees
from downrange.jobs import ingest
from downrange.layers.details import launch_details
from downrange.layers.pages import parse_pages
from downrange.session import session_settings
from downrange.sources.page_files import scan_pages, write_page_files
from tests.support import (
    make_landing,
    landings,
    make_page_body,
    get_physical_plan,
    collect_sorted_rows,
)

TRUNCATED_JSON = '{"count": 1, "results": [{"id": "a"'


def test_archive_keeps_first_valid_landing_and_never_overwrites_it(spark, warehouse):
    archive = warehouse.archive
    valid_body = '{\r\n "results": [{"id": "é\\u00e9"}] }\n'
    first_batch = [
        make_landing(1, TRUNCATED_JSON, 0),
        make_landing(1, valid_body, 5),
        make_landing(1, make_page_body(), 9),
    ]
    assert ingest.archive_pages(
        landings(spark, *first_batch, *first_batch), archive
    ) == {
        "pages_archived": 1,
        "landings_quarantined": 1,
    }

    second_batch = [
        make_landing(1, make_page_body(), 2),
        make_landing(1, "{}", 20),
        make_landing(2, make_page_body(), 99_999),
    ]
    reports = [
        ingest.archive_pages(landings(spark, *first_batch, *second_batch), archive)
        for _ in range(2)
    ]
    assert [list(report.values()) for report in reports] == [[1, 1], [0, 0]]
    assert collect_sorted_rows(archive.pages(), "records", "body", "ingest_date") == [
        (0, make_page_body(), "20260101"),
        (1, valid_body, "20260101"),
    ]
    assert collect_sorted_rows(archive.quarantine(), "defect", "body") == [
        ("no_results", "{}"),
        ("not_json", TRUNCATED_JSON),
    ]


def test_page_body_must_be_a_single_json_value(spark):
    suffixes = [",1] junk", ",null]", ',{"next": null}]', ",{}", " \n"]
    pages = (
        make_landing(page_no, make_page_body({"id": "a"}) + suffix)
        for page_no, suffix in enumerate(suffixes)
    )
    defects = collect_sorted_rows(
        parse_pages(landings(spark, *pages)), "source_file", "defect"
    )
    assert [defect for _, defect in defects] == [*["not_json"] * 4, None]


def test_rocket_subtree_preserves_arbitrary_precision_numbers(spark):
    rocket_json = f'{{"a":[1e400,-0.{"3" * 50},7],"b":"\\" 1e400","id":{"1" * 40}}}'
    pages_df = landings(
        spark,
        make_landing(1, f'{{"results": [{{"rocket": {rocket_json}}}]}}'),
        make_landing(2, '{"results": [{1e400: 2}]}'),
    )
    assert collect_sorted_rows(
        rocket_subtrees(pages_df), "rocket_id", "rocket_json"
    ) == [("1" * 40, rocket_json)]


def test_archive_writes_one_file_per_small_date_partition(
    spark, warehouse, like_a_cluster
):
    pages = (
        make_landing(n, make_page_body(), date=f"2026010{day}")
        for day in range(5)
        for n in range(99)
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        unseen_df = warehouse.archive.unseen(landings(spark, *pages))
        assert get_physical_plan(unseen_df).count("Exchange") == 1
        warehouse.archive.store(unseen_df)
    assert len(list(Path(warehouse.archive.path).rglob("*.parquet"))) == 5


def test_archive_splits_large_partition_and_deduplicates_hot_key(
    spark, warehouse, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("downrange.sources.archive.PAGES_PER_FILE", 10)
    duplicate_landings = (
        make_landing(1, make_page_body({"id": minute}), minute)
        for minute in range(1, 30)
    )
    unseen_df = warehouse.archive.unseen(
        landings(
            spark,
            *duplicate_landings,
            *(make_landing(n, make_page_body()) for n in range(60)),
        )
    )
    assert get_physical_plan(unseen_df).count("Exchange") == 2
    warehouse.archive.store(unseen_df)
    assert collect_sorted_rows(warehouse.archive.pages(), "records") == [(0,)] * 60
    assert 1 < len(list(Path(warehouse.archive.path).rglob("*.parquet"))) <= 9


def test_archive_excludes_uncommitted_files_from_killed_run(spark, warehouse):
    pages_df = landings(spark, make_landing(1, make_page_body()))
    uncommitted_path = (
        f"{warehouse.archive.path}/_temporary/0/task_1/shelf=pages/ingest_date=20260101"
    )
    pages_df.write.parquet(uncommitted_path)
    ingest.archive_pages(pages_df, warehouse.archive)
    assert warehouse.archive.pages().count() == 1


def test_arbitrary_feed_names_round_trip_through_files(spark, tmp_path):
    feeds = ["", ".hidden", "../up", "v2:launches", "%%x", "[a]*é %41+"]
    names = sorted(f"{feed}_20260101_page001.json" for feed in feeds)
    pages = (
        make_landing(1, make_page_body()) | {"source_file": name} for name in names
    )
    write_page_files(landings(spark, *pages), str(tmp_path))
    scanned_df, _ = scan_pages(spark, str(tmp_path))
    assert collect_sorted_rows(scanned_df, "source_file") == [(name,) for name in names]


def test_unpacked_pages_are_byte_identical_and_never_overwritten(spark, tmp_path):
    body = '{"results":\r\n["🚀"]}'
    output_dir = tmp_path / "raw pages"
    for content in (body, make_page_body()):
        write_page_files(landings(spark, make_landing(1, content)), str(output_dir))
    assert [path.read_bytes() for path in output_dir.glob("20260101/*")] == [
        body.encode()
    ]


def test_flatten_reads_missing_fields_as_null_and_keeps_duplicates(
    spark, tmp_path, warehouse
):
    records = [
        {"id": "a", "mission": {"id": 17, "orbit": None}, "net": "soon"},
        {"id": "a", "mission": {}},
        {"id": None, "mission": None},
        {"id": "b", "mission": {"id": 17.0, "orbit": {"name": "Polar"}}, "extra": [1]},
    ]
    (tmp_path / "a+b c%_20260811_page001.json").write_text(make_page_body(*records))
    (tmp_path / "launches_20260811_page002.json").write_text(make_page_body())
    (tmp_path / "state.txt").write_text("not a page")
    staging = warehouse.table("staged_launches")
    report = ingest.flatten_to_staging(spark, str(tmp_path), staging)
    assert report == {"files": 2, "rows": 4, "distinct_launches": 2}
    assert collect_sorted_rows(
        staging.read(), "launch_id", "mission_id", "orbit_name", "net"
    ) == [
        (None, None, None, None),
        ("a", None, None, None),
        ("a", "17", None, "soon"),
        ("b", "17", "Polar", None),
    ]
    lineage = set(collect_sorted_rows(staging.read(), "source_file", "ingest_date"))
    assert lineage == {("a+b c%_20260811_page001.json", "20260811")}


@pytest.mark.parametrize(
    "body", [TRUNCATED_JSON, '{"detail": "slow down"}', "", " \n", "[]"]
)
def test_flatten_fails_on_malformed_file_and_reports_its_name(
    spark, tmp_path, warehouse, body
):
    (tmp_path / "launches_20260811_page001.json").write_text(
        make_page_body({"id": "a"})
    )
    (tmp_path / "launches_20260811_page002.json").write_text(body)
    staging = warehouse.table("staged_launches")
    with pytest.raises(Exception, match="launches_20260811_page002.json"):
        ingest.flatten_to_staging(spark, str(tmp_path), staging)
    assert not staging.exists()


def test_reflatten_filters_on_latest_record_per_launch(spark, warehouse):
    def make_record(launch_id, version, celestial_body):
        return {
            "id": launch_id,
            "last_updated": version,
            "pad": {"celestial_body": celestial_body},
        }

    page = make_page_body(
        make_record("stays", "t1", "Earth"),
        make_record("moved", "t1", "Earth"),
        make_record("moved", "t2", "Moon"),
        make_record("unknown", "t1", None),
    )
    table = warehouse.table("earth_launches")
    ingest.archive_pages(landings(spark, make_landing(1, page)), warehouse.archive)
    assert ingest.reflatten_earth_only(spark, warehouse.archive.path, table) == {
        "from_earth": 1,
        "from_another_body": 1,
        "from_an_unknown_body": 1,
    }
    assert collect_sorted_rows(table.read(), "launch_id") == [("stays",)]


def test_details_accept_only_integer_ids_and_finite_masses(spark):
    payloads = '[{"id": 5.0, "mass": 1e30}, {"id": 6, "mass": 1e400}, 7]'
    latest_record = (
        f'{{"id": "a", "last_updated": "t2", "rocket": {{"payloads": {payloads}}}}}'
    )
    older_page = make_page_body(
        {"id": "a", "last_updated": "t1", "program": [{"id": 1}]}
    )
    pages_df = landings(
        spark,
        make_landing(1, older_page),
        make_landing(2, f'{{"results": [{latest_record}]}}'),
    )
    (details,) = launch_details(parse_pages(pages_df)).collect()
    assert details.program is None
    assert details.payloads == [(None, None, 1e30), (6, None, None), None]


def test_backfill_is_resumable_and_idempotent(tmp_path, warehouse, monkeypatch):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "launches_20260811_page001.json").write_text(
        make_page_body({"id": "a"}, {"name": "keyless"})
    )
    (raw_dir / "launches_20260811_page002.json").write_text(TRUNCATED_JSON)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "audited_load", lambda *_: 1 / 0)
        ingest.backfill(str(raw_dir), warehouse)

    resume_report = ingest.backfill(str(raw_dir), warehouse)
    assert (
        resume_report["pages_archived"],
        resume_report["rows"],
        resume_report["rows_inserted"],
    ) == (0, 2, 1)
    assert collect_sorted_rows(warehouse.rejected.read(), "reason") == [
        ("no_launch_id",)
    ]
    rerun_report = ingest.backfill(str(raw_dir), warehouse)
    assert (rerun_report["rows_inserted"], rerun_report["rows_updated"]) == (0, 0)
    assert (warehouse.archive.quarantine().count(), warehouse.audit.read().count()) == (
        1,
        2,
    )


def test_backfill_loads_late_arriving_page_regardless_of_filename_date(
    spark, warehouse
):
    on_time_page = make_landing(1, make_page_body({"id": "a"}), date="20260201")
    late_page = make_landing(
        7, make_page_body({"id": "b"}), minute=99_999, date="20250101"
    )
    batches = [[on_time_page], [on_time_page, late_page], [on_time_page, late_page]]
    reports = [ingest.backfill(landings(spark, *batch), warehouse) for batch in batches]
    assert [(report["files"], report["rows_inserted"]) for report in reports] == [
        (1, 1),
        (1, 1),
        (0, 0),
    ]
    assert collect_sorted_rows(warehouse.bronze.read(), "launch_id") == [("a",), ("b",)]


def test_backfill_rejects_invalid_paths_before_writing(tmp_path, warehouse):
    for landing_path in (str(tmp_path / "absent"), str(tmp_path), " "):
        with pytest.raises((FileNotFoundError, ValueError)):
            ingest.backfill(landing_path, warehouse)
    assert list(tmp_path.iterdir()) == []
