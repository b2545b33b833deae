"""Compare each query with its reference SQL on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from stampwatch.queries import (
    all_queries,
    changes,
    changes_sql,
    detection,
    detection_sql,
    jobs,
    jobs_sql,
    streams,
    streams_sql,
)
from tests.support import (
    assert_one_row_per_key,
    assert_percentiles_close,
    assert_tables_equal,
    index_by_key,
    run_on_datasets,
)


def find_queries_with_sql():
    """Yield a test case for each query with a same-named statement in its `_sql` module."""
    for name, query in all_queries().items():
        statement = getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
        if statement:
            yield pytest.param(query, statement, id=name)


@pytest.fixture(scope="module")
def running(request, datasets):
    """Run all selected `test_result` queries concurrently, yielding futures by (query, dataset)."""
    cases = [item for item in request.session.items if item.function is test_result]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (query, dataset): pool.submit(dataset.run, query)
            for query in [case.callspec.params["query"] for case in cases]
            for dataset in datasets
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), list(find_queries_with_sql()))
def test_result(datasets, running, query, statement):
    for dataset in datasets:
        assert_tables_equal(
            running[query, dataset].result(), dataset.sql(statement), dataset
        )


def test_status_report(datasets):
    labels_by_section = {
        "freshness": ["iud="],
        "coverage": ["first="],
        "volume": ["p50_sec=", "p95_sec="],
        "health": ["changes=", "missed_windows=", "avg_sec="],
        "runs": ["rows="],
    }
    for dataset, result in run_on_datasets(jobs.status_report, datasets):
        expected = dataset.sql(jobs_sql.STATUS_REPORT_FIGURES)
        assert_tables_equal(result.drop_columns("line"), expected, dataset)
        lines = result.to_pylist()
        sort_keys = [
            (list(labels_by_section).index(line["section"]), line["line_no"])
            for line in lines
        ]
        assert sort_keys == sorted(sort_keys)
        assert all(
            label in line["line"]
            for line in lines
            for label in labels_by_section[line["section"]]
        )


def test_verify_access(datasets):
    for dataset, result in run_on_datasets(jobs.verify_access, datasets):
        assert_tables_equal(
            result.drop_columns("error_msg"), dataset.sql(jobs_sql.ACCESS_CHECK_FIGURES)
        )
        for row in result.to_pylist():
            assert (
                row["error_msg"] is None
                if row["passed"]
                else 0 < len(row["error_msg"]) <= 200
            )


def test_poll_with_failed_source(datasets):
    for dataset, result in run_on_datasets(jobs.poll_with_failed_source, datasets):
        assert_tables_equal(
            result.drop_columns("error_msg"),
            dataset.sql(jobs_sql.FAILED_SOURCE_FIGURES),
        )
        for row in result.to_pylist():
            error = row["error_msg"]
            assert error is None if row["status"] == "OK" else 0 < len(error) <= 500


def test_content_changes_match_sql_and_hashes_are_one_to_one(datasets):
    for dataset, result in run_on_datasets(detection.detect_content_changes, datasets):
        expected = dataset.sql(detection_sql.SILENT_EDITS)
        assert_tables_equal(result.select(range(4)), expected.select(range(4)), dataset)
        actual_by_key = index_by_key(result, "reqid", "captured_at")
        hash_content_pairs = {
            (actual_by_key[key][f"{version}_hash"], row[f"{version}_content"])
            for key, row in index_by_key(expected, "reqid", "captured_at").items()
            for version in ("old", "new")
        }
        assert (
            len(hash_content_pairs)
            == len(dict(hash_content_pairs))
            == len({content for _, content in hash_content_pairs})
        )


def test_lag_breaches_sorted_by_latency_descending(sample):
    latencies = sample.run(changes.lag_breaches)["observation_latency_sec"].to_pylist()
    assert latencies and latencies == sorted(latencies, reverse=True)


@pytest.mark.parametrize(
    ("query", "statement", "key", "slack"),
    [
        (
            changes.change_volume,
            changes_sql.CHANGE_VOLUME_LATENCIES,
            ["change_type"],
            0.01,
        ),
        (
            changes.latency_rollup_approx,
            changes_sql.MONTHLY_LATENCIES,
            ["month_start"],
            0.02,
        ),
        (
            streams.stream_change_volume,
            streams_sql.WINDOW_LATENCIES,
            ["window_start", "change_type"],
            0.01,
        ),
    ],
    ids=["change_volume", "latency_rollup_approx", "stream_change_volume"],
)
def test_approx_percentiles_within_tolerance(datasets, query, statement, key, slack):
    for dataset, result in run_on_datasets(query, datasets):
        assert_percentiles_close(
            result, dataset.sql(statement), ["target_table", *key], slack
        )


@pytest.mark.parametrize(
    ("query", "statement", "key_width"),
    [
        (streams.stream_inserts, streams_sql.UNSEEN_STATUS_ROWS, 2),
        (streams.stream_fact_inserts, streams_sql.UNSEEN_FACT_ROWS, 1),
        (streams.stream_lag_breaches, streams_sql.BREACHING_ROWS, 4),
    ],
    ids=["stream_inserts", "stream_fact_inserts", "stream_lag_breaches"],
)
def test_one_row_per_key(datasets, query, statement, key_width):
    for dataset, result in run_on_datasets(query, datasets):
        assert_one_row_per_key(
            result, dataset.sql(statement), result.column_names[:key_width]
        )
