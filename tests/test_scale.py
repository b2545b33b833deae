"""Query plan tests for scan pruning, shuffles and handling of skewed tables and keys."""

import re
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from stampwatch import TableSpec, status_report
from stampwatch.functions.times import timestamp_ntz_literal
from stampwatch.model import CHANGE_LOG, HEARTBEAT_LOG, RUN_LOG, SEEN_PKS
from stampwatch.operators import cadence, co_refresh, joins, latency, runs
from stampwatch.plans import poll
from stampwatch.plans.trailing import read_trailing_heartbeats
from stampwatch.queries import (
    changes,
    detection,
    downstream,
    freshness,
    health,
    jobs,
    profiling,
)
from stampwatch.state.folders import materialize
from tests.support import (
    make_timestamp,
    create_df,
    get_query_plan,
    collect_sorted_tuples,
)

LAZY_QUERIES = [
    jobs.publish_views,
    jobs.status_report,
    detection.pending_change_summary,
    detection.window_sizing,
    detection.capture_transitions,
    freshness.adaptive_missed_windows,
    changes.breach_attribution,
    changes.bulk_restamps,
    health.overlapping_runs,
    health.polling_gaps,
    health.run_count_reconciliation,
    health.row_count_reconciliation,
    health.state_audit,
    profiling.key_inversion_rate,
    downstream.refresh_bucket_choice,
]


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_max_partition_fraction(df):
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cartesian_joins_or_python_udfs(unaided, sample, query):
    plan = get_query_plan(query(unaided, str(sample.path)))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", plan)


def test_source_scans_prune_columns_and_push_down_watermark_filter(spark, sample):
    plan = get_query_plan(
        detection.since_watermark(spark, str(sample.path)), "formatted"
    )
    assert [len(s.split(",")) for s in re.findall("ReadSchema: (.*)", plan)] == [
        3,
        3,
        3,
    ]
    pushed_filters = re.findall("PushedFilters: (.*)", plan)
    assert len(pushed_filters) == 3 and all(
        "GreaterThan(lastupdateddate," in filters for filters in pushed_filters
    )


def test_read_since_prunes_month_partitions_and_pushes_down_day_filter(spark, state):
    event = "id", "T", "U", "1", None, "U", make_timestamp("10:00"), None
    state.append(CHANGE_LOG, create_df(spark, CHANGE_LOG.schema, [event]))
    plan = get_query_plan(
        state.read(CHANGE_LOG, since=datetime(2024, 3, 12, 15)), "formatted"
    )
    assert re.search(r"PartitionFilters: .*log_month#\d+ >= 2024-03-01", plan)
    assert "GreaterThanOrEqual(log_day,2024-03-12)" in plan


def test_logs_skewed_to_one_table_are_balanced_across_partitions(unaided):
    event_time = timestamp_ntz_literal(make_timestamp("00:00")) + F.expr(
        "id * INTERVAL 1 MINUTE"
    )
    log_df = unaided.range(30_000).withColumns(
        {
            "target_table": F.expr("if(id = 0, 'OTHER', 'HOT')"),
            "task_kind": F.lit("heartbeat_and_changes"),
            "status": F.lit("OK"),
            "observation_latency_sec": F.lit(5000),
            "finished_at": event_time + F.expr("INTERVAL 90 SECONDS"),
            **dict.fromkeys(
                ["heartbeat_id", "run_id", "change_id"], F.expr("string(id)")
            ),
            **dict.fromkeys(["observed_at", "max_source_ts", "started_at"], event_time),
        }
    )
    bulk_poll_df = log_df.withColumn(
        "observed_at",
        F.least(event_time, timestamp_ntz_literal(make_timestamp("05:00"))),
    )
    assert (
        get_max_partition_fraction(cadence.cdc_cycles(cadence.cdc_ticks(log_df))) < 0.25
    )
    assert get_max_partition_fraction(runs.overlapping_runs(log_df)) < 0.25
    assert (
        get_max_partition_fraction(latency.breach_attribution(bulk_poll_df, log_df))
        < 0.3
    )


@pytest.mark.parametrize(("limit", "broadcasts"), [(2, True), (1, False)])
def test_lookup_join_broadcasts_only_within_row_limit(
    unaided, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    skewed_df = unaided.range(5000).selectExpr("if(id < 3, id, 0) AS key", "id")
    lookup_df = unaided.range(2).selectExpr("id AS key", "id + 10 AS value")
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], "id", "left")
    assert ("Broadcast" in get_query_plan(joined_df)) == broadcasts
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert broadcasts or get_max_partition_fraction(joined_df) < 0.3


def test_sparse_salted_join_balances_hot_key_across_partitions(unaided):
    skewed_df = unaided.range(5000).selectExpr("if(id < 500, id, 0) AS key", "id")
    lookup_df = unaided.range(400).selectExpr("id AS key", "id + 10 AS value")
    joined_df = joins.sparse_salted_join(skewed_df, lookup_df, ["key"], "id", "left")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert get_max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize(
    ("limit", "left"), [(5, [3, 2]), (4, [500, 2]), (1, [500, 500])]
)
def test_prefilter_keeps_full_history_only_for_tables_with_many_candidates(
    unaided, monkeypatch, limit, left
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", limit)
    history_df = unaided.range(1000).selectExpr(
        "nullif(id, 0) AS key", "string(id % 2) target_table"
    )
    candidates_df = history_df.where("key < 5 OR key IS NULL")
    filtered_df = joins.prefilter_history(
        history_df, candidates_df, ["key", "target_table"]
    )
    assert [
        n for _, n in collect_sorted_tuples(filtered_df.groupBy("target_table").count())
    ] == left


def test_poll_prunes_partitions_by_table_and_change_type(spark, state):
    events = [
        ("", t, change_type, "1", None, change_type, make_timestamp("09:00"), 0)
        for t in "AB"
        for change_type in "IUD"
    ]
    state.append(CHANGE_LOG, create_df(spark, CHANGE_LOG.schema, events))
    state.append(
        SEEN_PKS,
        create_df(
            spark, SEEN_PKS.schema, [(t, "1", make_timestamp("09:00")) for t in "AB"]
        ),
    )
    source_df = spark.sql(
        "SELECT 'A' target_table, '1' row_pk, localtimestamp() source_ts, 'U' cdc_status"
    ).withColumn("observed_at", F.col("source_ts"))

    def get_partition_filters(detect):
        plan = get_query_plan(
            detect(source_df, [TableSpec("A", "id", "ts", "flag")], state.read),
            "formatted",
        )
        return [
            re.sub(r"#\d+", "", f) for f in re.findall("PartitionFilters: (.*)", plan)
        ]

    detectors = [poll.unseen_keys, poll.unlogged_inserts, poll.flagged_changes]
    (seen_filters,), (insert_filters,), (flagged_filters,) = map(
        get_partition_filters, detectors
    )
    assert all(
        "(of_table = a)" in filters
        for filters in (seen_filters, insert_filters, flagged_filters)
    )
    assert "(of_type = i)" in insert_filters and "of_type IN (u,d)" in flagged_filters


def test_large_window_with_few_unseen_keys_avoids_change_log_shuffle(
    spark, state, monkeypatch
):
    def record_plan_and_materialize(df):
        plans.append(get_query_plan(df, "formatted"))
        return materialize(df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 2)
    key_rows = [
        (table, str(key), make_timestamp("09:00"))
        for table in "AB"
        for key in range(50)
    ]
    state.append(SEEN_PKS, create_df(spark, SEEN_PKS.schema, key_rows[2:]))
    logged_inserts = [
        ("", table, "I", key, None, "I", ts, 0) for table, key, ts in key_rows[1:]
    ]
    state.append(CHANGE_LOG, create_df(spark, CHANGE_LOG.schema, logged_inserts))
    source_df = create_df(
        spark, "target_table string, row_pk string, source_ts timestamp_ntz", key_rows
    )
    source_df = source_df.selectExpr(
        "*", "'I' AS cdc_status", "source_ts AS observed_at"
    )
    specs = [TableSpec(table, "id", "ts", "flag") for table in "AB"]
    plans = []
    result = poll.find_changes(
        source_df, source_df, specs, state.read, record_plan_and_materialize
    )
    assert collect_sorted_tuples(result.new_keys, "target_table", "pk_value") == [
        ("A", "0"),
        ("A", "1"),
    ]
    assert collect_sorted_tuples(result.events, "target_table", "row_pk") == [
        ("A", "0")
    ]
    (log_lookup_plan,) = [
        plan for plan in plans if re.search(r"of_type#\d+ = i\)", plan)
    ]
    assert (
        "BroadcastHashJoin LeftSemi" in log_lookup_plan
        and "Union" not in log_lookup_plan
    )
    assert "EqualTo(target_table,A)" in log_lookup_plan


def test_candidate_pairs_from_one_load_are_balanced_across_partitions(unaided):
    constant_columns = dict.fromkeys(
        ["word", "stamp_count", "twins", "all", "rare"], F.lit(1)
    )
    tables_df = (
        unaided.range(300)
        .selectExpr("string(id) AS target_table")
        .withColumns(constant_columns)
    )
    pairs_df = co_refresh.find_candidate_pairs(materialize(tables_df))
    assert (
        pairs_df.count() == 300 * 299 // 2
        and get_max_partition_fraction(pairs_df) < 0.3
    )


def get_scan_locations(df):
    return re.findall("Location: (.*)", get_query_plan(df, "formatted"))


def test_pending_change_summary_rescans_only_swept_sources(spark, sample):
    locations = " ".join(
        get_scan_locations(detection.pending_change_summary(spark, str(sample.path)))
    )
    assert "req_notes" not in locations and "activity_fact" not in locations
    assert locations.count("applicant_tags") <= 1 and locations.count("app_skills") <= 1


def test_status_report_scans_heartbeats_once_and_joins_only_recent_runs(spark, state):
    start_times = [
        make_timestamp("00:00") + timedelta(minutes=n // 2) for n in range(30)
    ]
    started_runs = [
        (f"{n:02}", "T", "", t, None, "RUNNING", None, 0, False)
        for n, t in enumerate(start_times)
    ]
    finished_runs = [(*run[:5], "OK", *run[6:]) for run in started_runs[:-1]]
    state.append(
        RUN_LOG, create_df(spark, RUN_LOG.schema, started_runs + finished_runs)
    )
    report_df = status_report(state.read, make_timestamp("10:00"))
    assert (
        sum("heartbeat_log" in location for location in get_scan_locations(report_df))
        == 1
    )
    assert get_query_plan(report_df).count("LeftAnti") == 1
    expected = collect_sorted_tuples(
        runs.recent_runs(state.read(RUN_LOG)), "line_no", "status", "started_at"
    )
    assert (
        collect_sorted_tuples(
            report_df.where("section = 'runs'"), "line_no", "status", "line_ts"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("measure", "most"), [("interval_sec", 80), ("cycle_sec", 330)]
)
def test_long_outage_in_one_table_does_not_extend_lookback_for_others(
    spark, state, measure, most
):
    def make_heartbeat(table, hours_ago):
        observed_at = make_timestamp("00:00") - timedelta(hours=hours_ago)
        max_source_ts = observed_at.replace(hour=observed_at.hour // 2)
        return (
            f"{table}{hours_ago}",
            table,
            "TS",
            max_source_ts,
            1,
            None,
            None,
            None,
            observed_at,
            0,
        )

    hours_by_table = {
        "STEADY": range(720),
        "BACK": [*range(10), *range(466, 720)],
        "NEW": range(5),
    }
    log_df = create_df(
        spark,
        HEARTBEAT_LOG.schema,
        [make_heartbeat(t, n) for t in hours_by_table for n in hours_by_table[t]],
    )
    state.append(HEARTBEAT_LOG, log_df)
    trailing_df = read_trailing_heartbeats(
        state.read, make_timestamp("00:00") - timedelta(days=1), measure == "cycle_sec"
    )
    build_report = partial(
        cadence.cdc_interval_by_table, as_of=make_timestamp("00:00"), measure=measure
    )
    assert (
        collect_sorted_tuples(build_report(trailing_df))
        == collect_sorted_tuples(build_report(log_df))
        and trailing_df.count() < most
    )
