"""Tests for reports on small inputs with hand-calculated expected results."""

from stampwatch import TableSpec
from stampwatch.model import CHANGE_LOG, HEARTBEAT_LOG, SEEN_PKS
from stampwatch.operators import blind_spots, cadence, freshness
from tests.support import make_timestamp, create_df, collect_sorted_tuples


def heartbeats(spark, *readings):
    """Build one table's heartbeat log from (poll time, max source timestamp, row count) tuples."""
    rows = [
        (
            poll_time,
            "T",
            "TS",
            max_ts and make_timestamp(max_ts),
            row_count,
            None,
            None,
            None,
            make_timestamp(poll_time),
            None,
        )
        for poll_time, max_ts, row_count in readings
    ]
    return create_df(spark, HEARTBEAT_LOG.schema, rows)


def test_publish_delay(spark):
    heartbeats_df = heartbeats(
        spark,
        ("10:00", "09:00", 1),
        (
            "10:01",
            "09:55",
            1,
        ),  # Published 300 to 360 s after its timestamp: midpoint 330
        (
            "10:02",
            "10:01:40",
            1,
        ),  # Timestamp is after the previous poll, so 0 to 20 s: midpoint 10
        ("10:03", "10:02", 1),  # 0 to 60 s: midpoint 30
        ("10:30", "10:10", 1),  # Excluded: observed after a polling gap
        ("10:31", "11:00", 1),  # Excluded: timestamp is in the future
    )
    [(table, load_count, p50, p95, max_delay)] = collect_sorted_tuples(
        cadence.publish_delay(heartbeats_df)
    )
    assert (table, load_count, p50, round(p95, 6), max_delay) == (
        "T",
        3,
        30,
        30 + 0.9 * 300,
        330,
    )


def test_poll_interval_sizing(spark):
    heartbeats_df = heartbeats(
        spark, *[(time, time, 1) for time in ("10:00", "10:01", "10:05", "10:06")]
    )
    # Detection delays are 240, 0 and 240 s with 5-minute polls; 840, 600 and 540 s with 15-minute polls.
    assert collect_sorted_tuples(
        cadence.poll_interval_sizing(heartbeats_df, [300, 900])
    ) == [
        ("T", 300, 3, 1, 160),
        ("T", 900, 3, 2, 660),
    ]


def test_source_regressions(spark):
    heartbeats_df = heartbeats(
        spark,
        ("10:00", "09:00", 100),
        ("10:01", "09:00", 90),  # A 10% drop in row count is within tolerance
        ("10:02", "08:59", 80),
        ("10:03", "08:57", 80),
        ("10:04", None, 0),
        ("10:05", None, 0),
        ("10:06", "08:00", 5),
    )
    assert collect_sorted_tuples(
        freshness.source_regressions(heartbeats_df).drop("target_table", "observed_at")
    ) == [
        ("10:02", "shrank", 10, 60),
        ("10:03", "stamp_fell", 0, 120),
        ("10:04", "emptied", 80, None),
    ]


def test_delete_coverage(spark):
    # Key 1 is active, 2 and 3 are soft-deleted, 4 has both kinds of row, and 5 to 7 are hard-deleted.
    cdc_flags = [
        ("1", "I"),
        ("2", "D"),
        ("3", "D"),
        ("4", "D"),
        ("4", None),
        ("8", "d"),
        (None, "D"),
    ]
    schema = "target_table string, row_pk string, cdc_status string"
    source_df = create_df(spark, schema, [("T", *flag) for flag in cdc_flags])
    seen_df = create_df(
        spark,
        SEEN_PKS.schema,
        [("T", key, make_timestamp("09:00")) for key in "12345677"],
    )
    logged_events = [
        ("T", "D", "2"),
        ("T", "D", "5"),
        ("T", "U", "6"),
        ("OTHER", "D", "7"),
    ]
    changes_df = create_df(
        spark,
        CHANGE_LOG.schema,
        [("", *e, None, "", make_timestamp("09:30"), 0) for e in logged_events],
    )
    report_df = blind_spots.delete_coverage(
        source_df, seen_df, changes_df, [TableSpec("T", "id", "ts", "flag")]
    )
    assert collect_sorted_tuples(report_df) == [("T", 8, 2, 1, 3, 2, 3 / 8)]
