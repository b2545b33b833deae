"""Initialize a state folder, load existing rows into it, and verify access before polling."""

import uuid
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stampwatch.frames import create_local_df, union_by_name
from stampwatch.functions.keys import row_hash
from stampwatch.functions.times import timestamp_ntz_literal
from stampwatch.model import (
    CHANGE_LOG,
    COUNT,
    FLAG,
    HEARTBEAT_LOG,
    OK,
    RUN_LOG,
    STATE_TABLES,
    TEXT,
    VERIFY_TASK,
    StateTable,
    build_schema,
)
from stampwatch.session import try_parallel_map, parallel_map
from stampwatch.sources.scan import read_source, scan_source
from stampwatch.sources.watch_list import WatchList
from stampwatch.state.layout import ARRIVAL
from stampwatch.state.store import VERIFIER, StateStore

# The access check's `target_table` in the run log, and the length limit of its error messages.
VERIFY_TARGET = "verify-role"
MAX_CHECK_ERROR_CHARS = 200

CHECKS_SCHEMA = build_schema(
    table_name=TEXT, passed=FLAG, row_count=COUNT, error_msg=TEXT
)


def init_state(spark: SparkSession, path: str) -> StateStore:
    """Open the state store at `path`, creating any missing tables empty. Idempotent."""
    return StateStore(spark, path).create()


def fill_default_columns(
    rows: DataFrame, table: StateTable, as_of: datetime
) -> DataFrame:
    """Add missing optional columns with their defaults: a UUID, `as_of`, zero, false or null."""
    defaults = {
        table.id_column: F.uuid(),
        table.time_column: timestamp_ntz_literal(as_of),
        "rows_inserted_to_changelog": F.lit(0),
        "possible_missed_window": F.lit(False),
    }
    skip_columns = {name.lower() for name in rows.columns} | set(table.required)
    missing_columns = [name for name in table.columns if name not in skip_columns]
    return rows.withColumns(
        {name: defaults.get(name, F.lit(None)) for name in missing_columns}
    )


def append_log(
    state: StateStore, table: StateTable, rows: DataFrame, as_of: datetime
) -> int:
    """Append rows with their defaults filled in, and return the number of rows written."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    state.append(table, fill_default_columns(observed_df, table, as_of))
    return observation.get.get("rows", 0)


def load_state(
    state: StateStore, existing: Mapping[StateTable, DataFrame], as_of: datetime
) -> dict[str, int]:
    """Append all rows of an existing state, including duplicates; return the rows added per table.

    Each load is identified by a checksum of its rows and is skipped only if an identical set of
    rows was already loaded, so an interrupted load is safe to retry.
    """
    markers_folder = state.folder / "loads"

    def load_table(state, table):
        rows = existing[table]
        input_columns = [
            name for name in table.columns if name in map(str.lower, rows.columns)
        ]
        count, checksum = _count_and_checksum(rows.select(*input_columns))
        load_id = f"{table.name}-{count}-{checksum % 2**64:016x}"
        if (markers_folder / load_id).exists():
            return table.name, 0
        # A load interrupted right after its append has written its rows but not its marker file.
        is_new = state.read_arrivals(table).where(F.col(ARRIVAL) == load_id).isEmpty()
        if is_new:
            state.append(
                table, fill_default_columns(rows, table, as_of), arrival=load_id
            )
        markers_folder.publish(load_id, b"")
        return table.name, count if is_new else 0

    with state.turn() as locked_state:
        return dict(parallel_map(partial(load_table, locked_state), existing))


def _count_and_checksum(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and checksum.

    This reads every value, unlike a plain count, which can be answered from Parquet footers.
    """
    hash_sum = F.sum(row_hash(rows.columns).cast("decimal(38)"))
    count, checksum = rows.agg(F.count("*"), hash_sum).first()
    return count, int(checksum or 0)


def describe_state(state: StateStore) -> DataFrame:
    """Return the row count and null count of every column in the state tables."""

    def describe_table(table):
        stats_sql = ", ".join(
            f"('{table.name}' AS table_name, '{name}' AS column_name,"
            f" count(*) AS row_count, count(*) - count({name}) AS null_count)"
            for name in table.columns
        )
        return (
            state.read(table)
            .selectExpr(f"array({stats_sql}) AS all")
            .selectExpr("inline(`all`)")
        )

    return union_by_name(map(describe_table, STATE_TABLES))


def count_table_rows(
    spark: SparkSession, readers: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Read and count each table. A failing table reports its error without stopping the others."""
    counts, errors = try_parallel_map(
        lambda name: _count_and_checksum(readers[name]())[0], readers
    )
    passed = [(name, True, count, None) for name, count in counts.items()]
    failed = [
        (name, False, None, msg[:MAX_CHECK_ERROR_CHARS]) for name, msg in errors.items()
    ]
    return create_local_df(spark, passed + failed, CHECKS_SCHEMA)


def verify_access(specs: WatchList, state: StateStore, as_of: datetime) -> DataFrame:
    """Check that the sources and logs are readable and the sources have their configured columns.

    The run log passes only if a test run appended to it can be read back.
    """
    spark = state.spark

    def scan_table(spec):
        return scan_source(read_source(spark, spec), spec)

    def write_and_read_run_log():
        run_id = str(uuid.uuid4())
        schema = build_schema(
            run_id=TEXT, target_table=TEXT, task_kind=TEXT, status=TEXT
        )
        run_df = create_local_df(
            spark, [(run_id, VERIFY_TARGET, VERIFY_TASK, OK)], schema
        )
        with state.turn(VERIFIER) as locked_state:
            locked_state.append(RUN_LOG, fill_default_columns(run_df, RUN_LOG, as_of))
        if (
            state.read(RUN_LOG, as_of, inherited=False)
            .where(F.col("run_id") == run_id)
            .isEmpty()
        ):
            raise OSError("the run that was just written cannot be read back")
        return state.read(RUN_LOG)

    readers = {spec.name: partial(scan_table, spec) for spec in specs}
    readers |= {
        log.name.upper(): partial(state.read, log)
        for log in (CHANGE_LOG, HEARTBEAT_LOG)
    }
    readers[RUN_LOG.name.upper()] = write_and_read_run_log
    return count_table_rows(spark, readers)
