"""End-to-end CLI tests, from setup in an empty directory through state maintenance."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stampwatch.cli import main
from stampwatch.model import COUNT, TEXT, TIME, build_schema
from stampwatch.plans.maintenance import maintain
from stampwatch.plans.reports import REPORTS, ReportInputs
from stampwatch.queries import all_queries
from stampwatch.queries.dataset import AS_OF, REQ, ExportedDataset
from stampwatch.session import parallel_map
from tests.support import make_timestamp, write_parquet_file

SCHEMA = build_schema(id=COUNT, stamp=TIME, flag=TEXT)


@pytest.fixture
def run(spark, tmp_path):
    watch_list = tmp_path / "watch.toml"
    watch_list.write_text(f"""
        [[table]]
        name = "ORDERS"
        key = "id"
        ts_col = "stamp"
        status_col = "flag"
        sweep = true
        location = "{tmp_path}/orders.parquet"
        replica = "{tmp_path}/copy.parquet"
    """)

    def run_command(command, time_of_day, *extra_args):
        needs_watch_list = command in (
            "verify",
            "seed",
            "poll",
            "maintain",
            "replay",
            "serve",
            "swap",
        )
        options = [f"--state={tmp_path}/state", f"--as-of=2024-01-01T{time_of_day}Z"]
        return main(
            [
                command,
                *options,
                *[f"--watch-list={watch_list}"] * needs_watch_list,
                *extra_args,
            ],
            spark,
        )

    return run_command


def test_setup_poll_and_report_end_to_end(run, tmp_path, capsys):
    assert run("setup", "09:00") == 0
    assert run("verify", "09:01") == 1
    assert run("poll", "09:02") == 0
    assert run("poll", "09:03", "--strict") == 1

    write_parquet_file(
        tmp_path / "orders.parquet",
        SCHEMA,
        [(1, make_timestamp("09:00"), "I"), (2, make_timestamp("09:00"), "I")],
    )
    assert run("verify", "09:58") == run("seed", "09:59") == 0
    write_parquet_file(
        tmp_path / "orders.parquet",
        SCHEMA,
        [(1, make_timestamp("09:50"), "U"), (3, make_timestamp("09:50"), "I")],
    )
    assert (
        run("poll", "10:00", "--strict")
        == run("poll", "10:05", "--sweep", "--strict")
        == 0
    )
    capture_schema = build_schema(captured_at=TIME, id=COUNT, stamp=TIME, flag=TEXT)
    capture_rows = [(make_timestamp("10:06"), 4, make_timestamp("10:04"), "I")]
    archive_path = write_parquet_file(
        tmp_path / "later.parquet", capture_schema, capture_rows
    )
    assert run("replay", "10:07", "ORDERS", archive_path) == 0
    latest_path = write_parquet_file(
        tmp_path / "latest.parquet",
        capture_schema,
        [(make_timestamp("10:07"), *capture_rows[0][1:])],
    )
    schema_option = (
        "--schema=captured_at timestamp_ntz, id long, stamp timestamp_ntz, flag string"
    )
    assert run("announce", "10:07", "ORDERS", latest_path, "--closed") == 0
    assert run("serve", "10:07", "ORDERS", schema_option, "--every=0") == 0
    assert run("maintain", "10:08") == run("repair", "10:09", "marks") == 0
    assert run("swap", "10:09") == 1
    write_parquet_file(
        tmp_path / "copy.parquet",
        build_schema(id=COUNT, stamp=TIME, loaded_at=TIME),
        [],
    )
    assert run("swap", "10:09") == 0

    volume_sql = "SELECT change_type, event_count FROM change_volume_24h ORDER BY 1"
    assert run("sql", "10:10", volume_sql, f"--output={tmp_path}/volume") == 0
    assert pq.read_table(tmp_path / "volume").to_pydict() == {
        "change_type": ["D", "I", "U"],
        "event_count": [1, 2, 1],
    }
    capsys.readouterr()
    assert run("status", "10:10") == 0
    output = capsys.readouterr().out
    assert "10:00:00 ORDERS           heartbeat_and_changes  OK rows=2 MW" in output
    assert "stale_sec=180 rows=1 iud=1/0/0" in output


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in [*all_queries(), *REPORTS] if f"| `{name}` |" not in query_docs
    ] == []


def test_every_report_returns_rows_after_maintenance(spark, sample):
    dataset = ExportedDataset(spark, str(sample.path))
    archive_path = dataset.folder("req_captures").path
    capture_spec = replace(REQ, location=archive_path, captures=archive_path)
    inputs = ReportInputs(
        dataset.working_copy(), AS_OF, [*dataset.with_replicas(), capture_spec]
    )
    maintain(inputs.specs, inputs.state, AS_OF)
    counts = parallel_map(lambda report: report(inputs).count(), REPORTS.values())
    assert [
        name for name, count in zip(REPORTS, counts, strict=True) if not count
    ] == []
