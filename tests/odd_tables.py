"""Small synthetic input tables covering edge cases and malformed data.

Values are sampled from short lists, so ties, duplicates and nulls are common. The data is
skewed: one vehicle accounts for a third of the launches.
"""

import csv
import io
import json
import random
from datetime import date, timedelta

from downrange import schemas
from tests.support import START

INGEST_DATES = ["20260105", "20260112", "20260119", "20260126", "20260202"]
VERSIONS = [
    None,
    "",
    "2026-01-01T00:00:00Z",
    "2026-01-01T00:00:00.5Z",
    "2026-01-01T05:30:00+05:30",
    "2026-01-02T00:00:00Z",
    "2026-01-01T23:00:00-05:00",
    "2026-01-03T00:00:00Z",
    "2026-01-04T00:00:00.000001Z",
]
BAD_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2020",
    "2021-02-30T00:00:00Z",
    "2021-02-03T04:05:06",
    "2021-02-03T04:05:06Z\n",
]
TIME_SUFFIXES = [
    "T00:00:00Z",
    "T23:59:59.999999Z",
    "T22:00:00-05:00",
    "T01:00:00+09:30",
]
JSON_VALUES = [None, 5, 5.0, 1e30, "5", True, [], {}]
ENTRY_VALUES = [None, 5, -7, 2**63, 2.5, "5", True, [], {}]
BAD_FIELDS = ["", "NaN", " 1", "2147483648", "1d"]
BAD_IDS = ["", "n/a", "-3", " 3", "3.00", "3\n", "1234567890123456789", "٣"]
NAME_VARIANTS = ["Heron X", "heron-x", " HERON__X ", "Heron X+", "Héron X"]
NAMES = [None, "", *NAME_VARIANTS, "ÉGRET", "égret", "--"]
LABELS = [None, "", "a", "B", 'say "hi", twice', "two\r\nlines", "￮", "🚀", "17.0"]
ORBITS = [
    None,
    *["Low Earth Orbit"] * 2,
    "Polar",
    "Suborbital",
    "suborbital",
    "Unknown",
]
PRECISIONS = [
    None,
    "Second",
    "Second",
    "Second",
    "Hour",
    "Day",
    "Month",
    "Quarter",
    "Year",
    "Week",
]
STATUSES = [None, 1, 2, 3, 3, 3, 3, 3, 4, 4, 5, 6, 7, 8, 9, 9, 10]
CLASSES = [
    None,
    "Orbital",
    "suborbital",
    "suborbital",
    "non_earth_launch",
    "not_a_launch_vehicle",
]
YEARS = [1959, 1969, 1970, 2019, 2020, 2021, 2021, 2022, 2023, 2023, 2024]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    staged = [
        _make_flat_row(rng, rng.randrange(250, 450), INGEST_DATES[1:4])
        for _ in range(350)
    ]
    existing_rows = [
        _make_flat_row(rng, rng.randrange(400), INGEST_DATES) for _ in range(800)
    ]
    bronze = [_to_bronze_row(rng, row) for row in existing_rows]
    pages, ingested_rows = _make_launch_pages(rng)
    return {
        "launch_pages": pages + pages[::7],
        "staged_launches": staged + staged[::9] + _make_near_duplicates(rng, staged),
        "bronze_launches": bronze
        + bronze[::9]
        + _make_near_duplicates(rng, bronze)
        + ingested_rows,
        "launch_details": [
            _make_launch_details(rng, launch_no) for launch_no in range(60, 430)
        ],
        "vehicle_configs": [
            _make_vehicle_config(rng, arrival_no)
            for arrival_no in rng.sample(range(500), 70)
        ],
        "vehicle_classes": [
            _make_classification_row(rng, config_id)
            for config_id in [*range(1, 27), 34, 35]
        ],
        "review_sheets": [_make_review_sheet(rng, sheet_no) for sheet_no in range(8)],
        "load_audit": [_make_audit_row(rng, run_no) for run_no in range(60)],
        "lookup_pages": _make_lookup_pages(),
    }


def _make_flat_row(rng: random.Random, launch_no: int, ingest_dates: list[str]) -> dict:
    launch_date = f"{rng.choice(YEARS)}-{rng.choice(['01-01', '01-01', '03-15', '07-01', '12-31'])}"
    net = launch_date + rng.choice(TIME_SUFFIXES)
    ingest_date = rng.choice(ingest_dates)
    row = {name: rng.choice(LABELS) for name in schemas.RECORD_PATHS}
    return row | {
        "launch_id": None if launch_no % 41 == 0 else f"launch-{launch_no}",
        "net": net if rng.random() < 0.93 else rng.choice(BAD_TIMESTAMPS),
        "net_precision_name": rng.choice(PRECISIONS),
        "last_updated": rng.choice(VERSIONS if rng.random() < 0.95 else BAD_TIMESTAMPS),
        "status_id": rng.choice(STATUSES),
        "provider_id": rng.choice([None, 1, 1, 2, 3, 9, 10]),
        "config_id": (
            1 if rng.random() < 0.33 else rng.choice([None, 2, 2, 3, *range(2, 31)])
        ),
        "config_name": rng.choice(NAMES),
        "mission_id": rng.choice([None, 17, 10**17 + 1]),
        "orbit_id": rng.choice([None, 1, 2, 99]),
        "orbit_name": rng.choice(ORBITS),
        "pad_id": rng.choice([None, 9, 10]),
        "source_file": f"main_{ingest_date}_page{rng.choice([1, 2, 1000]):03d}.json",
        "ingest_date": ingest_date,
    }


def _to_bronze_row(rng: random.Random, row: dict) -> dict:
    def format_id(value: int) -> str:
        formatted = rng.choice([str(value), f"{value}.0"])
        return formatted if rng.random() < 0.97 else rng.choice([*BAD_IDS, f"0{value}"])

    return row | {
        name: format_id(row[name])
        for name in schemas.ID_COLUMNS
        if row[name] is not None
    }


def _make_near_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Copy every fifth row, keeping its version and page but resampling one column."""
    columns = [
        "name",
        "status_id",
        "provider_id",
        "config_id",
        "orbit_name",
        "pad_name",
    ]
    return [
        row | {(name := rng.choice(columns)): rng.choice(rows)[name]}
        for row in rows[::5]
    ]


def _make_raw_record(rng: random.Random, row: dict) -> dict:
    record = {
        "rocket": {"id": rng.randrange(99), "stages": [{"reused": None}], "note": "é\n"}
    }
    for name, path in schemas.RECORD_PATHS.items():
        *parent_keys, leaf_key = path.split(".")
        parent = record
        for key in parent_keys:
            parent = parent.setdefault(key, {})
        parent[leaf_key] = row[name]
    record["pad"]["celestial_body"] = rng.choice(
        [None, "Earth", "Earth", "earth", "Moon"]
    )
    record["orbital_launch_attempt_count"] = rng.choice([None, 0, 12])
    record[rng.choice(["odds", "Odds", "a.b"])] = rng.choice(JSON_VALUES)
    if rng.random() < 0.2:
        record["mission"]["orbit"] = rng.choice([None, {}, {"abbrev": "X"}])
    if rng.random() < 0.3:
        key = rng.choice(["mission", "mission", "rocket", "pad", "status"])
        record[key] = rng.choice([None, {}, {"other": 1}, "none"])
    if rng.random() < 0.2:
        del record[rng.choice(sorted(record))]
    return record


def _with_detail_lists(record: dict) -> dict:
    """Add program, booster and payload lists to the record in place, many with invalid types."""
    rng = random.Random(json.dumps(record))
    for path, fields in schemas.DETAIL_LISTS.values():
        parent = record.get("rocket") if path.startswith("rocket.") else record
        entries = _entries(rng, **dict.fromkeys(fields, ENTRY_VALUES))
        if parent and isinstance(parent, dict) and rng.random() < 0.9:
            parent[path.rpartition(".")[2]] = rng.choice(
                [*[entries] * 6, [{}, 5, []], {}, "none"]
            )
    return record


def _make_launch_pages(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Return landed API pages and bronze rows derived from a subset of their records."""
    pages, ingested_rows = [], []
    runs = [(feed, day) for feed in ("main", "mirror-é 1") for day in INGEST_DATES]
    for feed, ingest_date in runs:
        for page_no in rng.sample(range(1, 6), rng.randint(2, 5)):
            source_file = f"{feed}_{ingest_date}_page{page_no:03d}.json"
            for _ in range(rng.choice([1, 1, 2, 3])):
                rows = [
                    _make_flat_row(rng, rng.randrange(500, 640), [ingest_date])
                    | {"source_file": source_file}
                    for _ in range(rng.choice([0, 8, 20]))
                ]
                rows += _make_near_duplicates(rng, rows)
                ingested_rows += [_to_bronze_row(rng, row) for row in rows[::6]]
                page = {
                    "count": rng.choice([None, 40, 40, 41, "50", 60.0]),
                    "next": rng.choice([None, f"https://example.invalid/{len(pages)}"]),
                    "results": [
                        _with_detail_lists(_make_raw_record(rng, row)) for row in rows
                    ],
                }
                body = json.dumps(
                    page, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
                )
                if rng.random() < 0.25:
                    body = rng.choice(
                        [
                            body[:-1],
                            body + "]}",
                            f"[{body}]",
                            "",
                            '{"count": 99, "results": {}}',
                        ]
                    )
                pages.append({"source_file": source_file, "body": body})
    pages += [
        {
            "source_file": "failed_20260105_page002.json",
            "body": '{"detail": "slow down"}',
        },
        {
            "source_file": "main_20260115_page001.json",
            "body": '{"count": 0, "results": []}',
        },
        {
            "source_file": "long_20260105_page1001.json",
            "body": '{"results": [null, 7, {}]}',
        },
    ]
    for page, minute in zip(pages, rng.sample(range(100_000), len(pages))):
        page["landed_at"] = START + timedelta(minutes=minute)
    return pages, ingested_rows


def _entries(rng: random.Random, **choices: list) -> list | None:
    entries = [
        (
            {name: rng.choice(values) for name, values in choices.items()}
            if rng.random() < 0.9
            else None
        )
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]
    return entries if rng.random() < 0.9 else None


def _make_launch_details(rng: random.Random, launch_no: int) -> dict:
    return {
        "launch_id": f"launch-{launch_no}",
        "program": _entries(rng, id=[None, 1, 2, 3], name=LABELS),
        "launcher_stage": _entries(
            rng,
            launcher_id=[None, *[1] * 8, *range(20)],
            reused=[None, True, False, False],
        ),
        "payloads": _entries(rng, mass=[None, -1.0, 0.0, 0.25, 1200.5]),
    }


def _make_vehicle_config(rng: random.Random, arrival_no: int) -> dict:
    return {
        "arrival_no": arrival_no,
        "id": rng.randrange(1, 45),
        "name": (
            rng.choice(NAMES) if rng.random() < 0.5 else f"Stork {rng.randrange(20)}"
        ),
        "is_placeholder": rng.choice([None, True, False]),
        "reusable": rng.choice([None, True, False]),
        "leo_capacity": rng.choice([None, -5.0, 0.0, 900.0]),
        "apogee": rng.choice([None, 0.0, 200.0]),
        "maiden_flight": rng.choice([None, date(1969, 12, 31)]),
        "total_launch_count": rng.choice([None, 0, 3, 5]),
        "families": _entries(rng, id=[None, *range(40)], name=LABELS),
    }


def _make_classification_row(rng: random.Random, config_id: int) -> dict:
    return {
        "config_id": str(config_id),
        "leo_capacity": rng.choice([None, -5.0, 0.0, 900.0]),
        "vehicle_class": "orbital" if config_id % 4 else CLASSES[config_id // 4 - 1],
    }


def _make_review_sheet(rng: random.Random, sheet_no: int) -> dict:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(schemas.CLASSIFICATION_FIELDS)
    for _ in range(12):
        record = [
            rng.randrange(1, 33),
            rng.choice(NAMES),
            rng.choice(["", "-7", "2147483647"]),
            rng.choice(["", "0.0", "12", "1.5E7"]),
            rng.choice(["", ".5"]),
            rng.choice(["", "True", "FALSE"]),
            rng.choice(["orbital", "orbital", *CLASSES]),
            rng.choice(LABELS),
        ]
        if rng.random() < 0.25:
            record[rng.choice([0, 2, 3, 4, 5])] = rng.choice(BAD_FIELDS)
        writer.writerow(rng.choice([*[record] * 10, record[:-1], [*record, ""], []]))
    return {
        "sheet_file": f"sheet {sheet_no}.csv",
        "returned_at": START + timedelta(days=sheet_no % 3),
        "csv_text": (
            buffer.getvalue().rstrip("\r\n") if sheet_no % 2 else buffer.getvalue()
        ),
    }


def _make_audit_row(rng: random.Random, run_no: int) -> dict:
    return {
        "run_id": f"run-{run_no}",
        "run_timestamp": START + timedelta(hours=rng.randrange(0, 300, 6)),
        "source_file": "staging.parquet",
        "rows_in_source": 9,
        "rows_inserted": rng.choice([0, 0, 4]),
        "rows_updated": rng.choice([0, 0, 5]),
        "duration_seconds": rng.randrange(999) / 100,
        "status": rng.choice(["success", "success", "failed"]),
    }


def _make_lookup_pages() -> list[dict]:
    pages = [
        (
            "orbits",
            1,
            [{"id": 1, "name": "Old", "abbrev": "O"}, {"id": 2, "name": None}, None],
        ),
        ("orbits", 2, [{"id": 1, "name": "Lost"}, {"id": "7"}, {"id": 8.0}, {"id": 5}]),
        (
            "orbits",
            2,
            [{"id": 1, "name": "Earlier"}, {"id": 1, "name": " Low "}, {"name": "?"}],
        ),
        (
            "launch_statuses",
            1,
            [{"id": n, "name": str(n), "description": ""} for n in range(1, 9)],
        ),
        ("launch_statuses", 2, None),
    ]
    return [
        {
            "source_file": f"{lookup_name}_{file_no}.json",
            "lookup_name": lookup_name,
            "page_no": page_no,
            "body": json.dumps({"results": results}),
        }
        for file_no, (lookup_name, page_no, results) in enumerate(pages)
    ]
