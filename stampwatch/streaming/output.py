"""File stream sources and an exactly-once sink for streaming jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stampwatch.frames import create_local_df
from stampwatch.operators.sequences import last_row_per_group
from stampwatch.state.folders import GRACE_PERIOD, Folder, VersionedFolder

# Compacting this many folders at a time keeps a year of one-minute batches in under 50 folders.
MERGE_AFTER = 8

Reducers = Mapping["Part", Callable[[DataFrame], DataFrame]]


@dataclass(frozen=True)
class Part:
    """A table that a streaming job writes with every micro-batch."""

    name: str
    schema: StructType

    def store(self, batch_folder: Folder, df: DataFrame) -> DataFrame:
        return (batch_folder / self.name).store(df.to(self.schema))


def read_parquet_stream(
    spark: SparkSession, location: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream existing and new Parquet files from `location`, which may also be a single file."""
    # Spark treats a plain path as a directory, but a glob pattern can also match a file.
    parent, separator, name = location.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: Folder,
    every: timedelta | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query with trigger interval `every`, or `availableNow` if unset."""
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(mode)
    if every:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start(checkpointLocation=checkpoint.path)


class StreamOutput:
    """A streaming job's output folder, with its checkpoint and one committed subfolder per batch.

    A batch's results and the state for the next batch are committed atomically. When Spark retries
    a batch after a restart, the batch is either skipped or reprocessed from the same state.

    Args:
        every: the trigger interval. If unset, the job processes the available data and stops.
        grace: how long folders written by this process are retained after compaction.
    """

    def __init__(
        self,
        folder: Folder,
        every: timedelta | None = None,
        grace: timedelta = GRACE_PERIOD,
    ):
        self._folder = folder
        self._batches = VersionedFolder(folder / "batches")
        self._every = every
        self._grace = grace

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, Folder], object],
        append_parts: Sequence[Part] = (),
        mode: str = "append",
        reducing: Reducers | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. `write_batch` writes one batch's parts to the given folder.

        Each batch appends to the parts in `append_parts` and `reducing`, and overwrites the others.
        During compaction, each part in `reducing` goes through its reducer to drop superseded rows.
        """
        reducers = dict.fromkeys(append_parts, lambda df: df) | dict(reducing or {})

        def process_batch(batch_df, batch_id):
            last_commit = self._batches.latest()
            last_batch_id = VersionedFolder.number(last_commit) if last_commit else -1
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint in {self._folder.path} is behind its batches"
                )
            if batch_id == last_batch_id:
                # Stateful operators only commit their state once the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            staging_folder = self._batches.draft(batch_id)
            write_batch(batch_df, staging_folder)
            self._batches.commit(
                staging_folder, history=self._history_with(staging_folder, reducers)
            )
            if (batch_id + 1) % MERGE_AFTER == 0:
                self._discard_merged()

        return start_foreach_batch(
            stream_df, process_batch, self._folder / "checkpoint", self._every, mode
        )

    def appended(self, part: Part) -> DataFrame:
        """Return the rows that all batches have appended to a part."""
        return self._read(part, self._history())

    def upserted(self, part: Part, keys: list[str], order_by: list[str]) -> DataFrame:
        """Return the last row per key by `order_by`. Keys must be unique within each batch."""
        history = self._history()
        df = self._read(part, history)
        return (
            last_row_per_group(df, keys, order_by) if sum(history.values()) > 1 else df
        )

    def latest(self, part: Part) -> DataFrame:
        """Return the rows that the last committed batch wrote to a part."""
        last_commit = self._batches.latest()
        return self._read(part, [last_commit.name] if last_commit else [])

    def _history(self) -> dict[str, int]:
        """Map each folder that holds appended parts to its batch count, oldest first."""
        last_commit = self._batches.latest()
        return self._batches.notes(last_commit)["history"] if last_commit else {}

    def _history_with(
        self, staging_folder: Folder, reducers: Reducers
    ) -> dict[str, int]:
        """Return the history including this batch, compacting folders with equal batch counts."""
        history, batch_count = self._history() | {staging_folder.name: 1}, 1
        while (
            len(
                to_compact := [name for name in history if history[name] == batch_count]
            )
            >= MERGE_AFTER
        ):
            batch_count *= len(to_compact)
            compacted_name = f"{staging_folder.name}/last-{batch_count}"
            for part, reducer in reducers.items():
                part.store(
                    self._batches.folder / compacted_name,
                    reducer(self._read(part, to_compact)),
                )
            history = {
                name: n for name, n in history.items() if name not in to_compact
            } | {compacted_name: batch_count}
        return history

    def _discard_merged(self) -> None:
        if oldest_retained := self._batches.in_force(self._grace):
            referenced_names = {
                name.partition("/")[0]
                for name in self._batches.notes(oldest_retained)["history"]
            }
            for folder in self._batches.before(oldest_retained):
                if folder.name not in referenced_names:
                    folder.discard()

    def _read(self, part: Part, folder_names: Iterable[str]) -> DataFrame:
        spark = self._folder.spark
        paths = [
            (self._batches.folder / name / part.name).path for name in folder_names
        ]
        if not paths:
            return create_local_df(spark, [], part.schema)
        return spark.read.schema(part.schema).parquet(*paths)
