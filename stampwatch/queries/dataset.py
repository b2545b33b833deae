"""The staffing dataset: monitored sources, snapshots, downstream replicas and state tables.

A directory with one Parquet table per name, all exported at `AS_OF`, just before a poll.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegerType

from stampwatch.model import (
    COUNT,
    STATE_TABLES,
    TEXT,
    TIME,
    WATERMARK_STATE,
    StateTable,
    build_schema,
)
from stampwatch.operators.detection import Watermarks, with_observed_at
from stampwatch.operators.heartbeats import collect_watermarks
from stampwatch.sources.scan import read_source, scan_watch_set
from stampwatch.sources.watch_list import TableSpec, WatchList
from stampwatch.state.folders import Folder, new_work_folder
from stampwatch.state.layout import filter_rows
from stampwatch.state.store import StateStore

AS_OF = datetime(2024, 3, 13, 15)

APPLICANT_TAGS = TableSpec(
    "APPLICANT_TAGS", "tagid", "lastupdateddate", "cdcstatus", sweep=True
)
APP_SKILLS = TableSpec(
    "APP_SKILLS",
    "skillid",
    "lastupdateddate",
    "cdcstatus",
    flagged_deletes=True,
    sweep=True,
)
REQ_NOTES = TableSpec("REQ_NOTES", "noteid", "lastupdateddate", "cdcstatus")
ACTIVITY_FACT = TableSpec("ACTIVITY_FACT", "activitykey", "actdatetime")

WATCH_LIST = (APPLICANT_TAGS, APP_SKILLS, REQ_NOTES, ACTIVITY_FACT)
STATUS_TABLES = tuple(spec for spec in WATCH_LIST if not spec.is_fact)
FACT_TABLES = tuple(spec for spec in WATCH_LIST if spec.is_fact)
SWEPT_TABLES = tuple(spec for spec in WATCH_LIST if spec.sweep)

# Job requests are delivered as full snapshots (captures) rather than polled at the source.
REQ = TableSpec(
    "REQ", "reqid", "lastupdateddate", "cdcstatus", flagged_deletes=True, sweep=True
)
CAPTURE_SCHEMA = build_schema(
    reqid=COUNT,
    captured_at=TIME,
    companyid=COUNT,
    title=TEXT,
    payrate=DecimalType(9, 2),
    openings=IntegerType(),
    lastupdateddate=TIME,
    cdcstatus=TEXT,
)

REPLICA_NAMES = {
    APPLICANT_TAGS.name: "tags_replica",
    APP_SKILLS.name: "skills_replica",
    REQ_NOTES.name: "notes_replica",
    ACTIVITY_FACT.name: "activity_replica",
}

# Schema of the REQ_NOTES replica, and the content columns replicated from the source.
REPLICA_SCHEMA = build_schema(
    noteid=COUNT, reqid=COUNT, notetext=TEXT, lastupdateddate=TEXT, loaded_at=TIME
)
REPLICA_CONTENT = ("notetext", "reqid")


@dataclass(frozen=True)
class ExportedDataset:
    """Reader for the exported dataset in the directory at `path`."""

    spark: SparkSession
    path: str

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, str(self.path)) / f"{name.lower()}.parquet"

    def read(
        self,
        table: StateTable,
        since: datetime | None = None,
        of: WatchList | None = None,
        change_types: Collection[str] | None = None,
        newest_runs: int | None = None,
    ) -> DataFrame:
        """Mirror `StateStore.read`, ignoring `newest_runs` since an export has one row per run."""
        return filter_rows(
            self.folder(table.name).read(table.schema), table, since, of, change_types
        )

    def located(self, specs: WatchList = WATCH_LIST) -> list[TableSpec]:
        """Return the table specs with their source locations set to paths in this dataset."""
        return [replace(spec, location=self.folder(spec.name).path) for spec in specs]

    def with_replicas(self) -> list[TableSpec]:
        """Return the table specs with both source and replica locations set."""
        return [
            replace(spec, replica=self.folder(REPLICA_NAMES[spec.name]).path)
            for spec in self.located()
        ]

    def source(self, spec: TableSpec) -> DataFrame:
        return read_source(self.spark, self.located([spec])[0])

    def scan(self, specs: WatchList = WATCH_LIST) -> DataFrame:
        return scan_watch_set(self.spark, self.located(specs))

    def observe(self, specs: WatchList = WATCH_LIST) -> DataFrame:
        """Scan the sources and add an `observed_at` column set to `AS_OF`."""
        return with_observed_at(self.scan(specs), AS_OF)

    def marks(self) -> Watermarks:
        return collect_watermarks(self.read(WATERMARK_STATE), WATCH_LIST)

    def captures(self) -> DataFrame:
        return self.folder("req_captures").read(CAPTURE_SCHEMA)

    def replica(self) -> DataFrame:
        return self.folder("notes_replica").read(REPLICA_SCHEMA)

    def empty_state(self) -> StateStore:
        return StateStore(
            self.spark, new_work_folder(self.spark, "state").path
        ).create()

    def working_copy(self) -> StateStore:
        """Create a state store seeded from the export, with writes going to a separate directory."""
        table_paths = {table: self.folder(table.name).path for table in STATE_TABLES}
        return StateStore(self.spark, new_work_folder(self.spark, "state").path).create(
            table_paths
        )
