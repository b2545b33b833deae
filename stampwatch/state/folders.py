"""Parquet folders on any Hadoop-compatible file system."""

import json
import os
import re
import secrets
import tempfile
import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

PersistFn = Callable[[DataFrame], DataFrame]

MAX_SLUG_CHARS = 64

# How long a superseded version is retained so that in-flight readers can finish.
GRACE_PERIOD = timedelta(days=1)

_VERSION_NAME_PATTERN = re.compile(r"version=([0-9]+)-")

# Paths generated by this process, which are the only ones it may delete.
_created_by_this_process: set[str] = set()


@dataclass(frozen=True)
class Folder:
    """A path accessed through the Hadoop FileSystem API. `folder / name` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def for_table(self, table_name: str) -> "Folder":
        """Return a watched table's subfolder. The table name may contain any characters."""
        return (
            self
            / f"{slugify(table_name)}-{sha256(table_name.encode()).hexdigest()[:12]}"
        )

    def fresh(self, prefix: str) -> "Folder":
        """Return a unique child path that this process can later `discard`."""
        child = self / f"{prefix}-{uuid.uuid4().hex[:16]}"
        _created_by_this_process.add(child.path)
        return child

    def discard(self) -> bool:
        """Delete the path and return True if this process generated it with `fresh`, else False."""
        if self.path not in _created_by_this_process:
            return False
        fs, path = self._locate()
        fs.delete(path, True)
        _created_by_this_process.discard(self.path)
        return True

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the folder's current Parquet files. Files added later are not included."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path)

    def append(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append the rows to the folder as Parquet."""
        _writer(rows).parquet(self.path, mode="append", partitionBy=list(partition_by))

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the rows to the folder, which must not exist yet, and read them back."""
        _writer(rows).parquet(self.path)
        return self.read(rows.schema)

    def create(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def names(self) -> Iterator[str]:
        """Yield the names of the folder's non-hidden entries in descending order."""
        fs, glob_path = (self / "[^._]*")._locate()
        statuses = fs.globStatus(glob_path) or []
        for index in reversed(range(len(statuses))):
            yield statuses[index].getPath().getName()

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        fs, target_path = (self / name)._locate()
        temp_file = self.fresh(".unfinished")
        _, temp_path = temp_file._locate()
        try:
            with closing(fs.create(temp_path, False)) as stream:
                stream.write(content)
            if fs.getUri().getScheme() == "file":
                # A local rename would overwrite another writer's file; a hard link fails instead.
                os.link(
                    *(
                        fs.makeQualified(p).toUri().getPath()
                        for p in (temp_path, target_path)
                    )
                )
            elif fs.exists(target_path) or not fs.rename(temp_path, target_path):
                raise FileExistsError((self / name).path)
        finally:
            temp_file.discard()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _locate(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def _writer(rows: DataFrame) -> DataFrameWriter:
    options = {
        # With the default attempt ID, an append would also commit a killed job's leftover output.
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
        # Nothing here reads _SUCCESS markers.
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    return rows.write.options(**options)


def slugify(name: str) -> str:
    """Return a short, filesystem-safe form of a name. Different names may collide."""
    return re.sub("[^A-Za-z0-9]", "", name).lower()[:MAX_SLUG_CHARS] or "none"


class VersionedFolder:
    """A folder of versions numbered from 0, each visible only after it is committed.

    Parquet has no atomic overwrite, so new data is staged in a draft folder and then committed by
    writing one small file. A job that fails at any point leaves the old or the new version intact.
    The commit file is named by version number alone, so only one writer can commit each version.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.commits = folder / "_commits"

    @staticmethod
    def number(version: Folder) -> int:
        return int(_VERSION_NAME_PATTERN.match(version.name)[1])

    def latest(self) -> Folder | None:
        """Return the latest committed version, or None if there is none."""
        count = self._count()
        return self.folder / self._commit(count - 1)["folder"] if count else None

    def current(self) -> Folder:
        """Return the latest committed version, or raise FileNotFoundError if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been stored in {self.folder.path}")
        return version

    def draft(self, number: int | None = None) -> Folder:
        """Return a unique staging folder for the next version. Abandoned drafts are never reused."""
        return self.folder.fresh(
            f"version={self._count() if number is None else number:012d}"
        )

    def draft_after(self, version: Folder | None) -> Folder:
        """Return a draft that can be committed only while `version` is still the latest."""
        return self.draft(self.number(version) + 1 if version else 0)

    def commit(self, draft: Folder, **notes: Any) -> None:
        record = json.dumps({"folder": draft.name, "time": time.time(), "notes": notes})
        try:
            self.commits.publish_text(f"{self.number(draft):012d}", record)
        except FileExistsError as error:
            message = f"another job has written to {self.folder.path} in the meantime"
            raise RuntimeError(message) from error

    def notes(self, version: Folder | None) -> dict[str, Any]:
        """Return the version's commit metadata, or an empty dict if `version` is None."""
        return self._commit(self.number(version))["notes"] if version else {}

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Write and commit the rows as the next version, and return them as read back."""
        draft = self.draft()
        stored_df = draft.store(rows)
        self.commit(draft, **notes)
        return stored_df

    def in_force(self, age: timedelta) -> Folder | None:
        """Return the latest version committed at least `age` ago, if any."""
        cutoff = time.time() - age.total_seconds()
        numbers = range(self._count())
        count = bisect_left(
            numbers, True, key=lambda number: self._commit(number)["time"] > cutoff
        )
        return self.folder / self._commit(count - 1)["folder"] if count else None

    def superseded(self, grace_period: timedelta = timedelta(0)) -> list[Folder]:
        """List the versions and abandoned drafts superseded at least `grace_period` ago."""
        return (
            self.before(retained) if (retained := self.in_force(grace_period)) else []
        )

    def before(self, version: Folder) -> list[Folder]:
        """List the versions and abandoned drafts superseded by `version`."""
        folders = (
            self.folder / name
            for name in self.folder.names()
            if _VERSION_NAME_PATTERN.match(name)
        )
        return [
            other
            for other in folders
            if other != version and self.number(other) <= self.number(version)
        ]

    def _count(self) -> int:
        """Count commits by exponential search, relying on version numbers being contiguous."""

        def is_uncommitted(number):
            return not (self.commits / f"{number:012d}").exists()

        low, high = 0, 0
        while not is_uncommitted(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, lo=low, key=is_uncommitted)

    def _commit(self, number: int) -> dict[str, Any]:
        return json.loads(self.commits.read_text(f"{number:012d}"))


def new_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """An unused folder inside the shared one that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stampwatch-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).fresh(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back, for results that must outlive the caller.

    This truncates lineage in a way that survives executor loss, and gives Spark size statistics.
    """
    return new_work_folder(rows.sparkSession, "result").store(rows)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function like `materialize` whose output is deleted when the context exits."""
    scratch = new_work_folder(spark, "scratch")
    scratch.create()
    try:
        yield lambda rows: (scratch / uuid.uuid4().hex).store(rows)
    finally:
        scratch.discard()
