"""Test helpers for building small tables and comparing results with DuckDB."""

import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stampwatch.frames import create_local_df
from stampwatch.session import parallel_map


class Dataset:
    """An exported dataset that can be queried with both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, path: Path):
        self.spark, self.path = spark.newSession(), path
        self._database = duckdb.connect()
        for table_path in path.glob("*.parquet"):
            self._database.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
            )

    def __repr__(self):
        return self.path.name

    def run(self, query: Callable[[SparkSession, str], DataFrame]) -> pa.Table:
        return query(self.spark, str(self.path)).toArrow()

    def sql(self, statement: str) -> pa.Table:
        return pa.table(self._database.cursor().sql(statement))


def run_on_datasets(
    query, datasets: list[Dataset]
) -> Iterable[tuple[Dataset, pa.Table]]:
    """Run the query on all datasets in parallel and return (dataset, result) pairs."""
    return zip(
        datasets,
        parallel_map(lambda dataset: dataset.run(query), datasets),
        strict=True,
    )


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, context: object = None
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual.to_pylist(), expected.to_pylist(), context)


def assert_rows_equal(
    actual: list[dict], expected: list[dict], context: object = None
) -> None:
    def sort_key(row):
        return [
            repr(row[name]) for name in sorted(row) if not isinstance(row[name], float)
        ]

    def with_float_tolerance(row):
        return {
            name: pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for name, value in row.items()
        }

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    ):
        assert actual_row == expected_row or actual_row == with_float_tolerance(
            expected_row
        ), (context, actual_row, expected_row)
    assert len(actual) == len(expected), context


def index_by_key(table: pa.Table, *key_columns: str) -> dict[tuple, dict]:
    """Index rows by the key columns, asserting that the key is unique."""
    rows_by_key = {
        tuple(row[name] for name in key_columns): row for row in table.to_pylist()
    }
    assert len(rows_by_key) == len(table)
    return rows_by_key


def assert_percentiles_close(
    actual: pa.Table, expected: pa.Table, key_columns: list[str], rank_tolerance: float
):
    """Assert that exact columns match and p50/p95 are within `rank_tolerance` of their ranks in `latencies`."""
    exact = expected.drop_columns("latencies")
    assert_tables_equal(actual.select(exact.column_names), exact)
    estimates = index_by_key(actual, *key_columns)
    for group, row in index_by_key(expected, *key_columns).items():
        values = row["latencies"] or []
        for quantile, name in [(0.5, "p50_latency_sec"), (0.95, "p95_latency_sec")]:
            estimate, n = estimates[group][name], len(values)
            if not values:
                assert estimate is None
                continue
            min_rank = max(math.floor((quantile - rank_tolerance) * n), 1)
            max_rank = min(math.ceil((quantile + rank_tolerance) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1], (
                group,
                name,
            )


def assert_one_row_per_key(
    actual: pa.Table, allowed: pa.Table, key_columns: list[str]
) -> None:
    """Assert that `actual` contains exactly one of the allowed rows for each key in `allowed`."""
    assert actual.column_names == allowed.column_names
    allowed_rows = {tuple(row.values()) for row in allowed.to_pylist()}
    actual_by_key = index_by_key(actual, *key_columns)
    assert set(actual_by_key) == {
        tuple(row.values()) for row in allowed.select(key_columns).to_pylist()
    }
    assert {tuple(row.values()) for row in actual_by_key.values()} <= allowed_rows


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_df(spark, rows, struct_type)


def write_parquet_file(
    path: Path | str, schema: StructType, rows: Iterable[tuple]
) -> str:
    """Write rows to a single Parquet file without using Spark."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def make_timestamp(time_of_day: str) -> datetime:
    """Return a timestamp at the given time of day on 2024-01-01."""
    return datetime.fromisoformat(f"2024-01-01 {time_of_day}")
