"""Watch list configuration: the watched tables, their locations and their column names."""

import tomllib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampwatch.model import DELETE, INITIAL_WATERMARK, UPDATE


@dataclass(frozen=True)
class TableSpec:
    """Configuration for one watched table.

    A *status table* holds current rows, each with a load timestamp and a persistent CDC flag
    (I, U or D). A *fact table* holds events with an event time and has no flag.

    Attributes:
        name: the table's identifier in the state store.
        key: the primary key column or columns.
        ts_col: the load timestamp column, or the event time column of a fact table.
        status_col: the CDC flag column; None makes this a fact table.
        flagged_deletes: whether polls log soft deletes (rows flagged D).
        sweep: whether sweeps check for hard deletes.
        overlap_sec: how far before its watermark a status table is scanned for inserts.
        lookback_hours: how far before the current time a fact table is scanned for inserts.
        stamp_zone: the time zone assumed for timezone-naive timestamps.
        location: a path, or the name of a catalog table if `format` is "table".
        format: "table", or any Spark data source such as "parquet", "csv" or "jdbc".
        options: options for that data source.
        replica: a Parquet table with a downstream copy, for the jobs that compare or rebuild it.
        captures: a Parquet table with full captures, for the reports that compare them.
    """

    name: str
    key: str | tuple[str, ...]
    ts_col: str
    status_col: str | None = None
    flagged_deletes: bool = False
    sweep: bool = False
    overlap_sec: int = 60
    lookback_hours: int = 24
    stamp_zone: str = "UTC"
    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, hash=False, repr=False)
    replica: str | None = None
    captures: str | None = None

    def __post_init__(self):
        if not isinstance(self.key, str):
            object.__setattr__(self, "key", tuple(self.key))
        if not self.name or not self.key:
            raise ValueError("a watched table needs a name and a key")
        if self.flagged_deletes and self.is_fact:
            raise ValueError(f"{self.name}: flagged_deletes needs a status_col")

    @property
    def key_columns(self) -> tuple[str, ...]:
        return (self.key,) if isinstance(self.key, str) else self.key

    @property
    def is_fact(self) -> bool:
        return self.status_col is None

    @property
    def mark_column(self) -> str:
        """The timestamp column name as recorded in heartbeats and watermarks."""
        return self.ts_col.upper()

    @property
    def logged_flags(self) -> tuple[str, ...]:
        """The CDC flags for which a poll emits change events."""
        if self.is_fact:
            return ()
        return (UPDATE, DELETE) if self.flagged_deletes else (UPDATE,)

    @property
    def reach(self) -> timedelta:
        """The lookback duration of the insert window."""
        if self.is_fact:
            return timedelta(hours=self.lookback_hours)
        return timedelta(seconds=self.overlap_sec)

    def window_start(
        self,
        watermark: datetime | None,
        as_of: datetime,
        lookback: timedelta | None = None,
    ) -> datetime:
        """Return the exclusive lower bound of the insert window for a poll at `as_of`.

        Facts arrive out of order, so their window is relative to `as_of` and ignores the watermark.
        """
        reference_time = as_of if self.is_fact else watermark
        if reference_time is None:
            return INITIAL_WATERMARK
        return reference_time - min(
            self.reach if lookback is None else lookback, reference_time - datetime.min
        )


WatchList = Sequence[TableSpec]


def parse_watch_list(text: str) -> list[TableSpec]:
    """Parse a TOML watch list with one `[[table]]` section per `TableSpec`."""
    specs = [TableSpec(**entry) for entry in tomllib.loads(text).get("table", [])]
    if not specs:
        raise ValueError("the watch list has no [[table]] section")
    duplicates = [
        name for name, n in Counter(spec.name for spec in specs).items() if n > 1
    ]
    if duplicates:
        raise ValueError(
            f"the watch list names these tables twice: {', '.join(duplicates)}"
        )
    return specs


def is_watched(specs: WatchList) -> Column:
    """Return a predicate matching rows whose `target_table` is in `specs`."""
    return F.col("target_table").isin([spec.name for spec in specs])


def value_for_table(values_by_table: Mapping[str, Column]) -> Column:
    """Build a CASE expression mapping `target_table` to its value, or to null if it has none.

    On scanned sources this constant-folds to one expression per source, allowing predicate pushdown.
    """
    case_expr = F.when(F.lit(False), None)
    for name, value in values_by_table.items():
        case_expr = case_expr.when(F.col("target_table") == name, value)
    return case_expr
