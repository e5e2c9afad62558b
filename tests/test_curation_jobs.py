"""Tests for the lookup, catalog and classification jobs. Malformed inputs are synthetic."""

import csv

import pytest

from downrange import schemas
from downrange.jobs import curation
from downrange.layers.catalog import project_configs
from downrange.layers.classification import seed_worksheet, parse_review_sheets
from downrange.sources.sheets import load_seed, read_sheets, write_worksheet
from tests.support import (
    START,
    make_bronze_df,
    make_df,
    make_landing,
    landings,
    make_launch,
    make_page_body,
    collect_sorted_rows,
)

HEADER = ",".join(schemas.CLASSIFICATION_FIELDS)


def table(spark, name, *rows):
    return make_df(spark, list(rows), schemas.INPUT_TABLES[name])


def test_reports_malformed_lookup_pages(spark, warehouse, caplog):
    pages_df = table(
        spark,
        "lookup_pages",
        ("orbits_page001.json", "orbits", 1, make_page_body({"id": 1, "name": "Low"})),
        ("orbits_page002.json", "orbits", 2, '{"results": ['),
    )
    assert curation.load_lookups(pages_df, warehouse) == {
        "entries": 1,
        "broken_pages": 1,
    }
    assert collect_sorted_rows(warehouse.read("broken_lookup_pages")) == [
        ("orbits_page002.json", "not_json")
    ]
    assert "1 lookup pages are broken" in caplog.text


def test_catalog_casts_types_and_keeps_entire_record_from_latest_page(
    spark, warehouse, caplog
):
    pages_df = landings(
        spark,
        make_landing(
            1000, make_page_body({"id": 7, "name": "Later", "apogee": "high"})
        ),
        make_landing(
            999, make_page_body({"id": 7, "leo_capacity": 900}, {"name": "No id"})
        ),
        make_landing(
            2,
            make_page_body({"id": 8, "maiden_flight": "1961-04-12", "reusable": True}),
        ),
    )
    assert curation.load_catalog(project_configs(pages_df), warehouse)["vehicles"] == 2
    catalog_df = warehouse.read("vehicle_catalog").selectExpr(
        "id", "name", "leo_capacity", "apogee", "year(maiden_flight)", "reusable"
    )
    assert collect_sorted_rows(catalog_df) == [
        (7, "Later", None, None, None, None),
        (8, None, None, None, 1961, True),
    ]
    assert "downloaded without details" in caplog.text


def test_worksheet_is_sorted_and_round_trips_through_csv(spark, tmp_path):
    name = ' Héron, "X"\\\n🚀 '
    staged_df = make_bronze_df(
        spark,
        make_launch("a", config_id="1", config_name="Lone"),
        *(make_launch(key, config_id="2", config_name=name) for key in "bc"),
    )
    configs_df = table(
        spark, "vehicle_configs", {"arrival_no": 1, "id": 2, "leo_capacity": 2.5e7}
    )
    output_dir = tmp_path / "worksheet"
    write_worksheet(seed_worksheet(staged_df, configs_df), str(output_dir))

    (part_file,) = output_dir.glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert [row[:2] for row in csv.reader(csv_file)][1:] == [
            ["2", name],
            ["1", "Lone"],
        ]
    assert part_file.read_text(encoding="utf-8").endswith("1,Lone,1,,,,,\n")
    assert collect_sorted_rows(load_seed(spark, str(output_dir)))[1] == (
        "2",
        name,
        2,
        2.5e7,
        *[None] * 4,
    )


def test_rejects_seed_with_duplicate_ids(tmp_path, warehouse):
    (tmp_path / "seed.csv").write_text(
        f"{HEADER}\r\n1,A,,,,False,orbital,\r\n1,B,,,,,orbital,\r\n"
    )
    with pytest.raises(ValueError, match="1 repeated"):
        curation.seed_classes(str(tmp_path / "seed.csv"), warehouse)


def test_rejects_invalid_records_without_dropping_valid_ones(
    spark, tmp_path, warehouse
):
    long_note = 'a "b", c\r\n' * 20_000
    escaped_note = long_note.replace('"', '""')
    expected_defects = {
        f'1, 5" rocket,3,1.5,,TRUE,orbital,"{escaped_note}"': None,
        '2,"never closed,3,,,,orbital,': "unclosed_quote",
        '3,"",,,,,suborbital,"kept"': None,
        "4,A,,,,,orbital,one,too many": "wrong_field_count",
        ",A,,,,,orbital,": "no_config_id",
        "6,A,,,,,Orbital,": "class_not_accepted",
        "7,A,2147483648,,,,orbital,": "malformed_launch_count",
        "8,A,,NaN,,,orbital,": "malformed_leo_capacity",
        "9,A,,,,yes,orbital,": "malformed_is_placeholder",
    }
    (tmp_path / "my sheet.csv").write_bytes(
        "\r\n".join([HEADER, *expected_defects]).encode()
    )
    curation.load_review_sheets(read_sheets(spark, str(tmp_path)), warehouse)
    assert collect_sorted_rows(
        warehouse.read("class_reviews"), "config_id", "config_name", "notes"
    ) == [
        ("1", ' 5" rocket', long_note),
        ("3", None, "kept"),
    ]
    rejected_rows = collect_sorted_rows(
        warehouse.read("rejected_reviews"), "sheet_file", "record_text", "defect"
    )
    assert rejected_rows == sorted(
        ("my sheet.csv", *item) for item in expected_defects.items() if item[1]
    )


def test_apply_reviews_is_idempotent(spark, warehouse):
    classes_df = table(
        spark,
        "vehicle_classes",
        {"config_id": "1", "vehicle_class": "orbital", "notes": "untouched"},
        {"config_id": "2", "vehicle_class": "orbital"},
    )
    csv_text = f"{HEADER}\n2,,,,,,suborbital,hopper\n3,,,,,,orbital,new\n3,,,,,,suborbital,doubt\n"
    curation.load_review_sheets(
        table(spark, "review_sheets", ("a.csv", START, csv_text)), warehouse
    )
    for expected_changes in (2, 0):
        changes_df = curation.apply_reviews(
            warehouse.read("class_reviews"), classes_df, warehouse
        )
        classes_df = warehouse.read("vehicle_classes")
        assert changes_df.count() == expected_changes
        assert collect_sorted_rows(
            classes_df, "config_id", "vehicle_class", "notes"
        ) == [
            ("1", "orbital", "untouched"),
            ("2", "suborbital", "hopper"),
            ("3", "orbital", "new"),
        ]


def test_review_sheets_accept_any_finite_number(spark):
    lines = (f"1,A,1,{number},,,orbital," for number in ("1e100", "2E-0003", "1e400"))
    sheets_df = table(
        spark, "review_sheets", ("a.csv", START, "\n".join([HEADER, *lines]))
    )
    assert collect_sorted_rows(
        parse_review_sheets(sheets_df), "leo_capacity", "defect"
    ) == [
        (None, "malformed_leo_capacity"),
        (0.002, None),
        (1e100, None),
    ]
