"""Tests for column expressions and for scanning sources into the common schema."""

from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stampwatch import TableSpec, parse_watch_list
from stampwatch.functions import keys, text, times
from stampwatch.sources.scan import MissingColumnError, scan_source, scan_watch_set
from tests.support import make_timestamp, create_df, collect_sorted_tuples

# This local time does not exist in New York (the test session's time zone) because of DST.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 900_000)

fast_settings = settings(max_examples=5, deadline=None, derandomize=True, database=None)
datetime_strategy = st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1))


@fast_settings
@given(st.lists(st.tuples(datetime_strategy, datetime_strategy), min_size=40))
def test_time_arithmetic_matches_python(spark, pairs):
    pairs = [
        *pairs,
        (make_timestamp("00:00:00.9"), make_timestamp("00:00:01.1")),
        (make_timestamp("00:00"), DST_GAP_TIME),
    ]
    actual_df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", pairs).select(
        times.seconds_between("a", "b"),
        times.micros_between("a", "b"),
        times.floor_timestamp("b", times.HOUR),
        times.shift_timestamp("b", -times.DAY),
        times.format_time_of_day("b"),
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        (
            (b.replace(microsecond=0) - a.replace(microsecond=0))
            // timedelta(seconds=1),
            (b - a) // timedelta(microseconds=1),
            b.replace(minute=0, second=0, microsecond=0),
            b - times.DAY,
            f"{b:%H:%M:%S}",
        )
        for a, b in pairs
    ]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_local_hours_across_dst_transitions(spark, zone):
    starts = datetime(2024, 3, 7), datetime(2024, 10, 31)
    instants = [
        start + n * timedelta(minutes=15) for start in starts for n in range(700)
    ]
    actual_df = create_df(spark, "t timestamp_ntz", zip(instants)).select(
        times.local_hour("t", zone), times.in_business_hours("t", zone)
    )
    local_times = [t.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)) for t in instants]
    assert actual_df.collect() == [
        (t.hour, t.weekday() < 5 and 9 <= t.hour < 17) for t in local_times
    ]


@fast_settings
@given(
    st.lists(
        st.tuples(datetime_strategy, st.integers(-1080, 1080), st.sampled_from("T ")),
        min_size=40,
    )
)
def test_iso_timestamps_round_trip(spark, cases):
    rows = [
        (
            utc.replace(tzinfo=UTC)
            .astimezone(timezone(timedelta(minutes=offset)))
            .isoformat(separator),
        )
        for utc, offset, separator in cases
    ]
    parsed_df = create_df(spark, "stamp string", rows).select(
        times.parse_iso_timestamp("stamp")
    )
    assert parsed_df.collect() == [(utc,) for utc, _, _ in cases]


def test_composite_keys_ids_and_hashes_avoid_collisions(spark):
    pairs = [("a,b", "c"), ("a", "b,c"), ("a", ""), ("", "a"), ("a", "null")]
    pairs += [("a", None), (None, "a")]
    counts_df = create_df(spark, "x string, y string", pairs).agg(
        F.count_distinct(keys.key_string("x", "y")),
        F.count_distinct(keys.stable_id("x", "y")),
        F.count_distinct(keys.row_hash(["x", "y"])),
    )
    assert counts_df.first() == (5, 7, 7)


def test_pad_right_does_not_truncate_long_text(spark):
    names_df = create_df(spark, "name string", [("ab",), ("abcdef",)])
    assert collect_sorted_tuples(names_df.select(text.pad_right("name", 4))) == [
        ("ab  ",),
        ("abcdef",),
    ]


@pytest.mark.parametrize(
    ("stamp", "zone", "expected"),
    [
        ("TIMESTAMP '2024-03-10 02:30:00.9Z'", "UTC", DST_GAP_TIME),
        ("'2024-03-10T03:30:00.9+01:00'", "UTC", DST_GAP_TIME),
        ("TIMESTAMP_NTZ '2024-03-10 03:30:00.9'", "Europe/Paris", DST_GAP_TIME),
        (f"DATE '{date(2024, 1, 1)}'", "UTC", make_timestamp("00:00")),
    ],
)
def test_scan_normalizes_all_timestamp_types_to_utc(spark, stamp, zone, expected):
    source_df = spark.sql(
        f"SELECT CAST(1e20 AS DECIMAL(38,0)) AS `row.id`, {stamp} AS Stamp"
    )
    scanned_df = scan_source(
        source_df, TableSpec("T", "row.id", "stamp", stamp_zone=zone)
    )
    assert collect_sorted_tuples(scanned_df) == [("T", "1" + "0" * 20, expected, None)]


def test_missing_columns_are_reported_by_name(spark):
    with pytest.raises(MissingColumnError, match="ORDERS has no column stamp, flag"):
        scan_source(spark.range(1), TableSpec("ORDERS", "id", "stamp", "flag"))


def test_watch_list_supports_mixed_formats_and_composite_keys(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        "a,b,ts\n1,2,2024-01-01 10:00:00\n1,,2024-01-01 11:00:00\n"
    )
    spark.sql("SELECT 7 AS id, NULL AS ts, 'U' AS flag").createOrReplaceTempView(
        "listed"
    )
    specs = parse_watch_list(f"""
        [[table]]
        name = "LINES"
        key = ["a", "b"]
        ts_col = "ts"
        format = "csv"
        location = "{tmp_path}/lines.csv"
        options = {{ header = "true" }}

        [[table]]
        name = "LISTED"
        key = "id"
        ts_col = "ts"
        status_col = "flag"
        format = "table"
        location = "listed"
    """)
    assert collect_sorted_tuples(scan_watch_set(spark, specs)) == [
        ("LINES", None, make_timestamp("11:00"), None),
        ("LINES", '["1","2"]', make_timestamp("10:00"), None),
        ("LISTED", "7", None, "U"),
    ]


def test_watch_lists_are_validated():
    example = (Path(__file__).parents[1] / "examples" / "watch_list.toml").read_text()
    assert len(parse_watch_list(example)) == 4
    with pytest.raises(ValueError, match="twice"):
        parse_watch_list(example + example)
    with pytest.raises(ValueError, match="needs a status_col"):
        parse_watch_list(example + "flagged_deletes = true")
