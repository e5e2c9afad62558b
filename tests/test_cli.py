"""End-to-end CLI tests, from raw file ingestion to reporting."""

import json

import pytest
from pyspark.errors import ParseException

from downrange import schemas
from downrange.cli import main
from downrange.plans import named_queries
from downrange.plans.dataset import Dataset
from downrange.sources.sheets import load_seed
from tests.support import make_page_body, get_physical_plan, collect_sorted_rows

QUERIES_REQUIRING_DETAILS = (
    "mass_share",
    "reuse_rate",
    "booster_turnaround",
    "market_dashboard_totals",
    "launch_program_bridge",
    "program_summary",
)


def make_launch_record(
    launch_id: str, year: int, status: int, version: str = "2026-01-01T00:00:00Z"
) -> dict:
    return {
        "id": launch_id,
        "net": f"{year}-05-01T00:00:00Z",
        "net_precision": {"name": "Second"},
        "last_updated": version,
        "status": {"id": status},
        "launch_service_provider": {"id": 5, "name": "Marsh Lines"},
        "rocket": {
            "configuration": {"id": 7, "name": "Heron"},
            "launcher_stage": [{"launcher_id": 31, "reused": year > 2020}],
            "payloads": [{"id": year, "mass": 640}],
        },
        "pad": {"id": 1, "celestial_body": "Earth"},
        "program": [{"id": 2, "name": "Wader"}],
    }


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands `@` to a temp directory containing an initial download."""
    header = ",".join(schemas.CLASSIFICATION_FIELDS)
    files = {
        "raw/launches_20260101_page001.json": make_page_body(
            make_launch_record("a", 2020, 4), make_launch_record("b", 2021, 3)
        ),
        "configs/vehicles_20260101_page001.json": make_page_body(
            {"id": 7, "leo_capacity": 900}
        ),
        "lookups/launch_statuses_page001.json": make_page_body({"id": 3}, {"id": 4}),
        "seed/classes.csv": f"{header}\n7,Heron,2,,,,suborbital,\n",
        "sheets/first.csv": f"{header}\n7,Heron,2,900.0,,,orbital,reached orbit\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)

    def run_command(command: str, *extra_args: str, exit_code: int = 0) -> str:
        arguments = [arg.replace("@", str(tmp_path)) for arg in command.split()]
        assert main([*arguments, *extra_args]) == exit_code
        output = capsys.readouterr()
        return output.err if exit_code else output.out

    return run_command


def test_builds_and_updates_warehouse_end_to_end(spark, tmp_path, run):
    assert (
        json.loads(run("backfill --landings @/raw --warehouse @/w"))["rows_inserted"]
        == 2
    )
    run("lookups --pages @/lookups --warehouse @/w")
    run("catalog --source @/configs --warehouse @/w")
    run("worksheet --data @/w --output @/worksheet")
    run("seed --csv @/seed/classes.csv --warehouse @/w")
    run("reviews --sheets @/sheets --warehouse @/w --save-to @/impact")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/impact"), "market_change"
    ) == [(2,)]
    assert json.loads(run("build --warehouse @/w")) == {"launches": 2}
    run("check --warehouse @/w")
    assert "Marsh Lines" in run("overview --data @/w")
    assert "failure" in run(
        "sql --data @/w --statement", "SELECT outcome FROM stg_launches"
    )
    assert "bronze_launches" not in get_physical_plan(
        Dataset(spark, f"{tmp_path}/w").launches
    )
    statement = "SELECT name, status FROM dim_provider, load_audit ORDER BY 1;"
    assert "Marsh Lines|success" in run("sql --data @/w --statement", statement)
    with pytest.raises(ParseException):
        run(
            "sql --data @/w --statement",
            "INSERT INTO load_audit SELECT * FROM load_audit",
        )

    details = json.loads(
        run("details --archive @/w/archive --output @/w/launch_details")
    )
    assert (details["payloads_filled"], details["program_unknown"]) == (2, 0)
    assert "640.0" in run(
        "shares --data @/w --of mass --grain month --coarse-dates exclude"
    )
    for name in QUERIES_REQUIRING_DETAILS:
        assert not named_queries()[name](spark, f"{tmp_path}/w").isEmpty()
    assert json.loads(run("repair --archive @/w/archive --warehouse @/w")) == {
        "match": 2
    }

    rocket_override = {"rocket": {"configuration": {"id": 8, "name": "Egret"}}}
    revision = make_page_body(
        make_launch_record("b", 2022, 77, "2026-02-01T00:00:00Z") | rocket_override
    )
    (tmp_path / "raw/launches_20260201_page001.json").write_text(revision)
    report = json.loads(run("backfill --landings @/raw --warehouse @/w"))
    assert (report["rows_in_source"], report["rows_updated"]) == (1, 1)
    assert collect_sorted_rows(
        Dataset(spark, f"{tmp_path}/w").launches, "status_id"
    ) == [(4,), (77,)]
    run("worksheet --data @/w --output @/second")
    assert collect_sorted_rows(load_seed(spark, f"{tmp_path}/second"), "config_id") == [
        ("7",),
        ("8",),
    ]
    run("refresh --warehouse @/w")
    assert "bronze_launches" not in get_physical_plan(
        Dataset(spark, f"{tmp_path}/w").launches
    )
    fact_df = Dataset(spark, f"{tmp_path}/w").tables.fact.read()
    assert collect_sorted_rows(fact_df, "launch_year") == [(2020,), (2022,)]
    assert "status_in_lookup (1)" in run("check --warehouse @/w", exit_code=1)


def test_ingest_steps_run_as_standalone_commands(run):
    run("archive --landings @/raw --archive @/archive")
    assert json.loads(run("unpack --archive @/archive --output @/files")) == {
        "pages": 1
    }
    assert json.loads(run("flatten --archive @/files --staging @/staging"))["rows"] == 2
    assert (
        json.loads(run("load --source @/staging --warehouse @/w"))["rows_inserted"] == 2
    )
    assert (
        json.loads(run("reflatten --archive @/archive --output @/earth"))["from_earth"]
        == 2
    )


def test_stream_processes_only_new_json_files(spark, tmp_path, run):
    command = "stream --job pages --inbox @/raw --warehouse @/w --files-per-batch 1"
    run(command)
    (tmp_path / "raw/launches_20260101_page002.json").write_text(
        make_page_body(make_launch_record("c", 2022, 3))
    )
    run(command)
    flat_df = Dataset(spark, f"{tmp_path}/w").tables.read("flat_records")
    assert collect_sorted_rows(flat_df, "launch_id", "pos") == [
        ("a", 0),
        ("b", 1),
        ("c", 0),
    ]


def test_report_commands_accept_options(run, odd_dir):
    assert "period_start" in run(
        f"cadence --data {odd_dir} --coarse-dates include --grain year"
    )
    assert "at_risk" in run(f"survival --data {odd_dir} --successes 3")
    assert "peer_median" in run(f"focus --data {odd_dir} --config-id 2")
    assert "fetched" in run(f"query --name capacity_profile --data {odd_dir}")


def test_failures_and_invalid_arguments_exit_nonzero(run):
    assert "failed" in run(
        "load --source @/absent.parquet --warehouse @/w", exit_code=1
    )
    assert "no table at" in run("overview --data @/w", exit_code=2)
    assert "no input" in run(
        "archive --landings @/absent --archive @/archive", exit_code=2
    )
    assert "must not lie in" in run(
        "backfill --landings @/raw --warehouse @/raw/w", exit_code=2
    )
    with pytest.raises(SystemExit):
        run("cadence --data @/w")
