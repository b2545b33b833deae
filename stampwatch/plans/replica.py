"""Jobs that load, reconcile and refresh the downstream replicas of watched tables."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import create_local_df, union_by_name
from stampwatch.functions import named_column
from stampwatch.functions.times import timestamp_ntz_literal
from stampwatch.model import CHANGE_LOG, TEXT, build_schema
from stampwatch.operators.replica import (
    ACCEPTED,
    validate_export,
    plan_refresh,
    reconcile,
    summarize_swap,
)
from stampwatch.session import try_parallel_map, parallel_map
from stampwatch.sources.scan import read_source
from stampwatch.sources.watch_list import TableSpec, WatchList
from stampwatch.state.folders import Folder, VersionedFolder, scratch_space
from stampwatch.state.store import REPLICAS, StateStore


class LoadedExport(NamedTuple):
    """The stored rows of an export: the original columns plus `stamp_utc` and `outcome`."""

    accepted: DataFrame
    quarantined: DataFrame


def load_export(export: DataFrame, spec: TableSpec, target: Folder) -> LoadedExport:
    """Load an export with ISO timestamp strings, quarantining invalid rows instead of failing.

    The `accepted` and `quarantine` partitions are written in a single pass.
    """
    validated = validate_export(export, spec)
    partition_value = F.when(F.col("outcome") == ACCEPTED, "accepted").otherwise(
        "quarantine"
    )
    versions = VersionedFolder(target)
    draft = versions.draft()
    draft.append(validated.withColumn("area", partition_value), partition_by=["area"])
    partitions = [draft / "area=accepted", draft / "area=quarantine"]
    for folder in partitions:
        folder.create()
    versions.commit(draft)
    return LoadedExport(*[folder.read(validated.schema) for folder in partitions])


def refresh_replica(
    source: DataFrame,
    replica: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    content_columns: Sequence[str],
    target: Folder,
) -> DataFrame:
    """Merge the logged changes into the replica, then store and return it; see `plan_refresh`.

    The result can itself be refreshed, and reapplying the same changes leaves its rows unchanged.
    """
    merged = plan_refresh(source, replica, changes, spec, content_columns).where(
        F.isnotnull("action")
    )
    return VersionedFolder(target).replace(merged)


def replica_in_force(spec: TableSpec, state: StateStore) -> DataFrame:
    """Read the replica last committed by `swap_replicas`, falling back to the watch list's path."""
    latest = state.table_versions(REPLICAS, spec).latest()
    return (latest or Folder(state.spark, spec.replica)).read()


def reconcile_replicas(specs: WatchList, state: StateStore) -> DataFrame:
    """Store and return the keys where each replica differs from its source; see `reconcile`."""
    with scratch_space(state.spark) as persist:

        def reconcile_table(spec):
            source = read_source(state.spark, spec)
            changes = state.read(CHANGE_LOG, of=[spec])
            return reconcile(
                source, replica_in_force(spec, state), changes, spec, persist
            )

        differences = union_by_name(
            parallel_map(reconcile_table, [spec for spec in specs if spec.replica])
        )
        return replica_differences(state).replace(differences)


def replica_differences(state: StateStore) -> VersionedFolder:
    """Return the versioned folder where `reconcile_replicas` stores its results."""
    return VersionedFolder(state.folder / "replica_differences")


def swap_replicas(specs: WatchList, state: StateStore, as_of: datetime) -> DataFrame:
    """Fully rebuild each replica and swap it in atomically if its row count matches the source.

    A replica keeps its columns and takes the source's data types. A table that fails keeps its old
    replica and does not affect the others. Returns each table's `summarize_swap` result, or its
    `error_msg`.
    """

    def swap_replica(spec):
        versions = state.table_versions(REPLICAS, spec)
        old_replica = replica_in_force(spec, state)
        source = read_source(state.spark, spec)
        draft = versions.draft()
        loaded = source.withColumn("loaded_at", timestamp_ntz_literal(as_of))
        new_replica = draft.store(
            loaded.select(*map(named_column, old_replica.columns))
        )
        if (written_count := new_replica.count()) != (source_count := source.count()):
            raise OSError(
                f"the new copy has {written_count} rows, but its source has {source_count}"
            )
        summary = summarize_swap(old_replica, new_replica, spec)
        versions.commit(draft)
        return summary

    summaries, errors = try_parallel_map(
        swap_replica, [spec for spec in specs if spec.replica]
    )
    error_rows = [(spec.name, message) for spec, message in errors.items()]
    failures = create_local_df(
        state.spark, error_rows, build_schema(target_table=TEXT, error_msg=TEXT)
    )
    return union_by_name([*summaries.values(), failures])
