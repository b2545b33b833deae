"""Data model for the state store: six table schemas, their constants and default thresholds."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Change types, which are also the CDC flag values in a status table.
INSERT = "I"
UPDATE = "U"
DELETE = "D"

# Flag logged for a row that was hard-deleted from its source without a CDC flag.
SILENT_DELETE_FLAG = "silent-disappear"

# Task kinds and statuses in the run log.
POLL_TASK = "heartbeat_and_changes"
SWEEP_TASK = "snapshot_diff"
VERIFY_TASK = "verify"
RUNNING = "RUNNING"
OK = "OK"
ERROR = "ERROR"

# Watermark of a table that has been seeded but not yet polled.
INITIAL_WATERMARK = datetime(2000, 1, 1)

# Default thresholds in seconds. A value must be strictly greater than a threshold to breach it.
MISSED_WINDOW_SEC = (
    600  # increase in a table's max source timestamp between consecutive polls
)
SLA_BREACH_SEC = 1800  # change detection latency, and staleness that counts as a stall
POLL_GAP_SEC = 90  # time between consecutive polls: 1.5x the one-minute poll interval

# Time zone used for hours of the day in reports.
BUSINESS_TIMEZONE = "America/New_York"

# Keys that identify a source row and a logged event. The most selective column comes first,
# because Spark's sorts compare a prefix of the first column before anything else.
ROW_KEY = ["row_pk", "target_table"]
EVENT_KEY = [*ROW_KEY, "change_type", "source_lastupdateddate"]

TEXT = StringType()
COUNT = LongType()
TIME = TimestampNTZType()
FLAG = BooleanType()


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class StateTable:
    """Definition of a state table. All timestamps are timezone-naive UTC.

    Attributes:
        required: columns that must be non-null on write.
        time_column: column recording when a row was written.
        id_column: unique id column of a log table; None for other tables.
    """

    name: str
    schema: StructType
    required: tuple[str, ...]
    time_column: str
    id_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def is_log(self) -> bool:
        return self.id_column is not None


RUN_LOG = StateTable(
    "run_log",
    build_schema(
        run_id=TEXT,
        target_table=TEXT,
        task_kind=TEXT,
        started_at=TIME,
        finished_at=TIME,
        status=TEXT,
        error_msg=TEXT,
        rows_inserted_to_changelog=COUNT,
        possible_missed_window=FLAG,
    ),
    required=("target_table", "task_kind"),
    time_column="started_at",
    id_column="run_id",
)

HEARTBEAT_LOG = StateTable(
    "heartbeat_log",
    build_schema(
        heartbeat_id=TEXT,
        target_table=TEXT,
        source_ts_column=TEXT,
        max_source_ts=TIME,
        row_count=COUNT,
        cdc_i_count=COUNT,
        cdc_u_count=COUNT,
        cdc_d_count=COUNT,
        observed_at=TIME,
        staleness_sec=COUNT,
    ),
    required=("target_table", "source_ts_column"),
    time_column="observed_at",
    id_column="heartbeat_id",
)

WATERMARK_STATE = StateTable(
    "watermark_state",
    build_schema(
        target_table=TEXT,
        watermark_column=TEXT,
        last_seen_max_value=TEXT,
        last_seen_at=TIME,
        updated_at=TIME,
    ),
    required=("target_table", "watermark_column"),
    time_column="updated_at",
)

SEEN_PKS = StateTable(
    "seen_pks",
    build_schema(target_table=TEXT, pk_value=TEXT, first_seen_at=TIME),
    required=("target_table", "pk_value"),
    time_column="first_seen_at",
)

CHANGE_LOG = StateTable(
    "change_log",
    build_schema(
        change_id=TEXT,
        target_table=TEXT,
        change_type=TEXT,
        row_pk=TEXT,
        source_lastupdateddate=TIME,
        cdcstatus_observed=TEXT,
        observed_at=TIME,
        observation_latency_sec=COUNT,
    ),
    required=("target_table", "change_type", "row_pk"),
    time_column="observed_at",
    id_column="change_id",
)

PK_SNAPSHOT = StateTable(
    "pk_snapshot",
    build_schema(target_table=TEXT, pk_value=TEXT, snapshot_at=TIME),
    required=("target_table", "pk_value"),
    time_column="snapshot_at",
)

STATE_TABLES = (
    RUN_LOG,
    HEARTBEAT_LOG,
    WATERMARK_STATE,
    SEEN_PKS,
    CHANGE_LOG,
    PK_SNAPSHOT,
)
LOG_TABLES = tuple(table for table in STATE_TABLES if table.is_log)
