"""The state store: a folder of six Parquet tables with fixed schemas."""

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwatch.model import PK_SNAPSHOT, RUN_LOG, RUNNING, STATE_TABLES, StateTable
from stampwatch.operators.sequences import last_row_per_group
from stampwatch.session import parallel_map
from stampwatch.sources.watch_list import TableSpec, WatchList
from stampwatch.state.folders import Folder, VersionedFolder
from stampwatch.state.layout import ARRIVAL, read_rows, filter_rows, write_rows
from stampwatch.state.leases import Lease

# Concurrent Spark appends to one folder delete each other's temporary files. Each job type
# therefore appends to its own partition of a log, and a lease serializes jobs of the same type.
WRITER_LEASE = "log_writer"
POLLER, SWEEPER, VERIFIER = WRITERS = ("poll", "sweep", "verify")

# Directories alongside the state tables, holding separately versioned data per watched table.
PER_TABLE_DIRS = ("snapshots", "replays", "backlogs", "replicas")
SNAPSHOTS, REPLAYS, BACKLOGS, REPLICAS = PER_TABLE_DIRS

# A callable that reads a state table with optional filters, like `StateStore.read`.
TableReader = Callable[..., DataFrame]


class StateStore:
    """Reads and writes the tables of one state folder.

    Any number of jobs may read concurrently. Writers must hold a lease, acquired with `turn`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, str(path))
        self._leases: dict[str, Lease] = {}

    @contextmanager
    def turn(self, *writers: str) -> Iterator["StateStore"]:
        """Block until the leases for the given `WRITERS` (all by default) are acquired.

        Yields the store to write through, which rejects writes once a lease has been lost.
        """
        leased_store = copy(self)
        with ExitStack() as stack:
            leased_store._leases = self._leases | {
                writer: stack.enter_context(Lease(self.folder / "turns" / writer))
                for writer in WRITERS
                if writer in (writers or WRITERS) and writer not in self._leases
            }
            yield leased_store

    def create(
        self, base_paths: Mapping[StateTable, str] | None = None
    ) -> "StateStore":
        """Create any missing tables, leaving existing ones unchanged.

        A table starts empty unless `base_paths` maps it to existing Parquet data. That data is
        read in place and never modified, which gives an instant working copy (a shallow clone) of
        a state of any size.
        """

        def create_table(table):
            versions = self.versions(table)
            if versions.latest() is None:
                initial_version = versions.draft(0)
                initial_version.create()
                versions.commit(initial_version, inherits=(base_paths or {}).get(table))

        parallel_map(create_table, STATE_TABLES)
        return self

    def versions(self, table: StateTable) -> VersionedFolder:
        return VersionedFolder(self.folder / table.name)

    def table_versions(self, subdir: str, spec: TableSpec) -> VersionedFolder:
        """Return a watched table's versioned folder under one of the `PER_TABLE_DIRS`."""
        return VersionedFolder((self.folder / subdir).for_table(spec.name))

    def all_table_versions(self, subdir: str) -> list[VersionedFolder]:
        return [
            VersionedFolder(self.folder / subdir / name)
            for name in (self.folder / subdir).names()
        ]

    def read(
        self,
        table: StateTable,
        since: datetime | None = None,
        inherited: bool = True,
        of: WatchList | None = None,
        change_types: Collection[str] | None = None,
        newest_runs: int | None = None,
    ) -> DataFrame:
        """Read the table's current rows, using the filters to skip data where possible.

        Args:
            since: include only rows written at or after this time.
            inherited: if False, exclude the rows that a working copy inherits from its base.
            of: include only rows for these watched tables.
            change_types: include only events of these types.
            newest_runs: include at least this many of the latest runs; older ones may be omitted.
        """
        versions = self.versions(table)
        filters = (since, of, change_types)
        version = versions.current()
        df = filter_rows(
            read_rows(table, version, *filters).drop(ARRIVAL), table, *filters
        )
        if table is RUN_LOG:
            df = _deduplicate_runs(df, newest_runs)
        if inherited and (base_path := versions.notes(version).get("inherits")):
            df = df.union(
                filter_rows(
                    Folder(self.spark, base_path).read(table.schema), table, *filters
                )
            )
        if table is PK_SNAPSHOT:
            df = filter_rows(self._with_own_snapshots(df, of), table, since)
        return df

    def read_arrivals(
        self, table: StateTable, version: Folder | None = None
    ) -> DataFrame:
        """Read the table's rows with the `ARRIVAL` column identifying the append that wrote each."""
        versions = self.versions(table)
        version = version or versions.current()
        df = read_rows(table, version)
        df = _deduplicate_runs(df) if table is RUN_LOG else df
        if base_path := versions.notes(version).get("inherits"):
            inherited = Folder(self.spark, base_path).read(table.schema)
            return df.union(inherited.withColumn(ARRIVAL, F.lit("inherited")))
        return df

    def append(
        self, table: StateTable, df: DataFrame, arrival: str | None = None
    ) -> None:
        """Append rows. A null in a required column aborts the whole write."""
        self._write(table, self.versions(table).current(), df.drop(ARRIVAL), arrival)

    def replace(
        self, table: StateTable, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Atomically overwrite the table with `transform` of its rows, and return the old rows.

        Fails without data loss if another job concurrently appends to or replaces the table.
        """
        versions = self.versions(table)
        version = versions.current()
        df = self.read_arrivals(table, version)
        draft = versions.draft_after(version)
        self._write(table, draft, transform(df))
        if set(self.read_arrivals(table, version).inputFiles()) != set(df.inputFiles()):
            raise RuntimeError(
                f"another job has written to {table.name} in the meantime"
            )
        self.commit(versions, draft)
        return df.drop(ARRIVAL)

    def commit_snapshot(self, spec: TableSpec, draft: Folder, part: str) -> None:
        """Commit the keys in the draft's `part` subfolder as the table's current snapshot."""
        self.commit(
            self.table_versions(SNAPSHOTS, spec), draft, table=spec.name, part=part
        )

    def commit(self, versions: VersionedFolder, draft: Folder, **notes: object) -> None:
        """Commit a version, or raise if this job has lost a lease."""
        self._check_turn()
        versions.commit(draft, **notes)

    def _write(
        self,
        table: StateTable,
        version: Folder,
        df: DataFrame,
        arrival: str | None = None,
    ) -> None:
        self._check_turn()
        writer = next(iter(self._leases), POLLER)
        folder = version / f"{WRITER_LEASE}={writer}" if table.is_log else version
        write_rows(table, folder, df, arrival or uuid.uuid4().hex)

    def _check_turn(self) -> None:
        for lease in self._leases.values():
            lease.check()

    def _with_own_snapshots(
        self, loaded_df: DataFrame, of: WatchList | None
    ) -> DataFrame:
        """Replace each table's loaded keys with its snapshot, if a seed or sweep has written one."""
        paths = {}
        requested_versions = [self.table_versions(SNAPSHOTS, spec) for spec in of or ()]
        for versions in (
            self.all_table_versions(SNAPSHOTS) if of is None else requested_versions
        ):
            if version := versions.latest():
                notes = versions.notes(version)
                paths[notes["table"]] = (version / notes["part"]).path
        if not paths:
            return loaded_df
        snapshots_df = self.spark.read.schema(PK_SNAPSHOT.schema).parquet(
            *paths.values()
        )
        if of is not None and len(paths) == len(of):
            return snapshots_df
        return snapshots_df.union(
            loaded_df.where(~F.col("target_table").isin(list(paths)))
        )


def _deduplicate_runs(runs_df: DataFrame, num_latest: int | None = None) -> DataFrame:
    """Deduplicate runs, which are logged at start and at finish, preferring the finish record."""
    is_running = F.col("status").eqNullSafe(RUNNING)
    if num_latest:
        recent_df = runs_df.orderBy(F.desc("started_at"), F.desc("run_id")).limit(
            2 * num_latest
        )
        return last_row_per_group(
            recent_df.withColumn("shut", ~is_running), ["run_id"], ["shut"]
        ).drop("shut")
    finished_df = runs_df.where(~is_running)
    running_df = runs_df.where(is_running).join(
        finished_df.select("run_id"), "run_id", "left_anti"
    )
    return finished_df.unionByName(running_df)
