"""Generate small edge-case exports with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the malformed timestamps and the error messages.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from pyspark.sql.types import IntegerType, StructType

from stampwatch.model import COUNT, STATE_TABLES, TEXT, TIME, build_schema
from stampwatch.queries.dataset import AS_OF, CAPTURE_SCHEMA, REPLICA_SCHEMA
from tests.support import write_parquet_file

_CDC_COLUMNS = {"lastupdateddate": TIME, "cdcstatus": TEXT}
SCHEMAS = {
    "applicant_tags": build_schema(
        tagid=COUNT,
        tagapplicant=COUNT,
        tagtag=TEXT,
        tagdetail=TEXT,
        tagdate=TIME,
        **_CDC_COLUMNS,
    ),
    "app_skills": build_schema(
        skillid=COUNT,
        applicantid=COUNT,
        skillname=TEXT,
        yearsused=IntegerType(),
        **_CDC_COLUMNS,
    ),
    "req_notes": build_schema(
        noteid=COUNT, reqid=COUNT, notetext=TEXT, notedate=TIME, **_CDC_COLUMNS
    ),
    "activity_fact": build_schema(
        activitykey=COUNT,
        actid=COUNT,
        applicantid=COUNT,
        acttype=TEXT,
        entereddate=TIME,
        actdatetime=TIME,
    ),
    "req_captures": CAPTURE_SCHEMA,
    "notes_replica": REPLICA_SCHEMA,
    **{table.name: table.schema for table in STATE_TABLES},
}

# Maps each typed replica to its source table and the source columns it excludes.
REPLICAS = {
    "tags_replica": ("applicant_tags", {"tagdate", "cdcstatus"}),
    "skills_replica": ("app_skills", {"cdcstatus"}),
    "activity_replica": ("activity_fact", {"entereddate"}),
}
SCHEMAS |= {
    replica: StructType([f for f in SCHEMAS[source] if f.name not in excluded]).add(
        "loaded_at", TIME
    )
    for replica, (source, excluded) in REPLICAS.items()
}

SOURCE_TABLES = ["APPLICANT_TAGS", "APP_SKILLS", "REQ_NOTES", "ACTIVITY_FACT"]
TABLE_NAMES = [
    *SOURCE_TABLES,
    "app_skills",
    "",
    "É/𝄞=1:",
    "A_NAME_OF_MORE_THAN_SIXTEEN_CHARACTERS",
]
CDC_FLAGS = ["I", "I", "U", "U", "D", "D", None, "", "u", "U ", "silent-disappear"]
TEXT_VALUES = [None, "", " ", "a", "A", "a ", "null", "é", "é", 'say "a",\nthen b']
ERROR_MESSAGES = [None, "", "timeout", "𝄞" * 90, "first line\nsecond line"]
RUNS_PER_TASK = {"heartbeat_and_changes": 120, "snapshot_diff": 30, "verify": 1}
TIMESTAMP_STRINGS = [
    None,
    "",
    "yesterday",
    "2024-03-10",
    "2024-03-10T02:30:00",
    "2024-03-10 02:30:00.5Z",
    "2024-03-10T02:30:00.123456-05:30",
    "2024-03-10T02:30:00.1234567",
    "2024-03-10T02:30:00.",
    "2024-03-10t02:30:00",
    "2024-03-10T02:30:00z",
    " 2024-03-10T02:30:00",
    "2024-03-10T02:30:00\n",
    "2024-03-10T02:30:00-00:45",
    "2024-03-10T02:30:00+18:00",
    "2024-03-10T02:30:00-18:01",
    "2024-03-10T02:30:00+05:60",
    "2024-03-10T02:30:00+0500",
    "2024-03-10T24:00:00",
    "2024-03-10T23:59:60",
    "2024-02-29T00:00:00",
    "2023-02-29T00:00:00",
    "2024-13-01T00:00:00",
    "0000-00-00 00:00:00",
    "1969-12-31T23:59:59.999999",
    "1582-10-10T12:00:00",
    "9999-12-31T23:59:59-01:00",
    "２０２４-03-10T02:30:00",
]

WATERMARK = AS_OF - timedelta(minutes=20, microseconds=250_000)
BOUNDARY_TIMESTAMPS = [
    *[AS_OF - timedelta(days=days) for days in (0, 1, 2, 7, 30, 90, 365, 400)],
    *[WATERMARK + timedelta(seconds=seconds) for seconds in (-3600, -60, 0, 600)],
    datetime(2024, 3, 10, 2, 30),
]
BOUNDARY_OFFSETS = [
    timedelta(microseconds=n) for n in (0, 0, 0, 1, -1, 900_000, -900_000)
]


def write_empty_export(folder: Path) -> Path:
    for name, schema in SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", schema, [])
    return folder


def write_edge_case_export(folder: Path, seed: int) -> Path:
    for name, rows in _ExportGenerator(seed).tables().items():
        write_parquet_file(folder / f"{name}.parquet", SCHEMAS[name], rows)
    return folder


class _ExportGenerator(Random):
    def tables(self) -> dict[str, list[tuple]]:
        heartbeats = list(self.heartbeats())
        runs = list(self.runs())
        log_times = [row[8] for row in heartbeats] + [
            t for row in runs for t in row[3:5] if t
        ]
        notes = [
            (n, self.small(), self.text(), self.stamp(), *self.status())
            for n in range(70)
        ]
        tables = {
            "applicant_tags": self.rows(
                150,
                self.key,
                self.small,
                self.text,
                self.text,
                self.stamp,
                self.stamp,
                self.flag,
            ),
            "app_skills": self.rows(
                200, self.key, self.small, self.text, self.small, self.stamp, self.flag
            ),
            "req_notes": notes,
            "activity_fact": self.rows(
                150,
                self.key,
                self.key,
                self.small,
                self.text,
                self.stamp,
                self.stamp,
                repeats=9,
            ),
            "req_captures": list(self.captures()),
            "notes_replica": [self.copy_of(self.choice(notes)) for _ in range(160)],
            "seen_pks": self.rows(
                170, self.table, self.key_text, self.moment, repeats=9
            ),
            "pk_snapshot": self.rows(
                400, self.table, self.key_text, self.moment, repeats=9
            ),
            "watermark_state": list(self.marks()),
            "change_log": [self.change(log_times) for _ in range(2500)],
            "heartbeat_log": heartbeats,
            "run_log": runs,
        }
        for rows in tables.values():
            self.shuffle(rows)
        return tables | {
            replica: list(self.typed_copy(replica, tables)) for replica in REPLICAS
        }

    def typed_copy(self, replica, tables):
        """Yield most of the source rows, occasionally substituting a value from another row."""
        source, _ = REPLICAS[replica]
        column_indices = [
            SCHEMAS[source].names.index(name) for name in SCHEMAS[replica].names[:-1]
        ]
        for row in self.sample(tables[source], 130):
            values = [
                self.choice([row] * 9 + [self.choice(tables[source])])[i]
                for i in column_indices
            ]
            key = self.choice([values[0]] * 9 + [self.key()])
            yield key, *values[1:], AS_OF - timedelta(days=self.choice([1, 7]))

    def rows(self, count, *column_generators, repeats=0):
        rows = [
            tuple(generate() for generate in column_generators) for _ in range(count)
        ]
        return rows + rows[:repeats]

    def id(self):
        return f"{self.getrandbits(64):x}"

    def key(self):
        edge_case_keys = [
            None,
            None,
            -1,
            -(2**63),
            2**63 - 1,
            2**16 - 1,
            2**16,
            2**32,
            2**48,
            -(2**40),
        ]
        return (
            self.choice(edge_case_keys) if self.random() < 0.2 else self.randrange(90)
        )

    def key_text(self):
        return self.choice([str(self.key())] * 8 + ["07", "", "7 "])

    def small(self):
        return self.choice([None, 1, 2, 3])

    def text(self):
        return self.choice(TEXT_VALUES)

    def flag(self):
        return self.choice(CDC_FLAGS)

    def table(self):
        return self.choice(TABLE_NAMES + SOURCE_TABLES * 2)

    def moment(self):
        return self.choice(BOUNDARY_TIMESTAMPS) + self.choice(BOUNDARY_OFFSETS)

    def stamp(self):
        old_timestamps = [
            datetime(2000, 1, 1),
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
        ]
        return self.choice([None, None, *old_timestamps, *[self.moment()] * 10])

    def status(self):
        return self.stamp(), self.flag()

    def timeline(self, count):
        """Return sorted timestamps clustered at boundaries, often tied or one threshold apart."""
        steps_sec = [0, 0, 0.5, 60, 60, 60, 60, 60, 89.5, 90, 91, 180, 900, 3600]
        timestamps = []
        while len(timestamps) < count:
            boundary = self.choice(BOUNDARY_TIMESTAMPS[:4] + BOUNDARY_TIMESTAMPS[8:])
            timestamps.append(boundary - timedelta(minutes=self.choice([0, 3])))
            for _ in range(self.randrange(25)):
                timestamps.append(
                    timestamps[-1] + timedelta(seconds=self.choice(steps_sec))
                )
        return sorted(timestamps)

    def marks(self):
        for table in TABLE_NAMES:
            for column in ("LASTUPDATEDDATE", "ACTDATETIME", "lastupdateddate"):
                if self.random() < 0.8:
                    watermark = self.choice([WATERMARK, WATERMARK, self.stamp(), None])
                    yield table, column, self.text(), watermark, self.moment()

    def heartbeats(self):
        for table in TABLE_NAMES:
            source_ts = None
            for observed_at in self.timeline(self.choice([1, 150, 150, 150])):
                step = timedelta(
                    seconds=self.choice([-300, 0, 0, 0, 1e-6, 300, 600, 600.000001])
                )
                age = timedelta(seconds=self.choice([-5, 100, 1800, 1801]))
                source_ts = self.choice(
                    [
                        None,
                        observed_at - age,
                        *[(source_ts or observed_at - age) + step] * 7,
                    ]
                )
                staleness_sec = (
                    source_ts
                    and int((observed_at - source_ts).total_seconds()) + self.skew()
                )
                column = self.choice(["LASTUPDATEDDATE"] * 5 + ["ACTDATETIME"])
                counts = (
                    self.choice([0, 5, 6]),
                    self.small(),
                    self.small(),
                    self.small(),
                )
                yield self.id(), table, column, source_ts, *counts, observed_at, staleness_sec
                if table == SOURCE_TABLES[0]:
                    yield self.id(), "TWIN", column, source_ts, *counts, observed_at, staleness_sec
                if table == SOURCE_TABLES[0] and self.random() < 0.7:
                    yield self.id(), "COUSIN", column, source_ts, *counts, observed_at, staleness_sec
        for table in ("ALWAYS_EMPTY", "EMPTY_TOO"):
            yield self.id(), table, "ACTDATETIME", None, 0, None, None, None, self.moment(), None

    def runs(self):
        for table in TABLE_NAMES[1:]:
            for task, count in RUNS_PER_TASK.items():
                for started_at in self.timeline(count):
                    runtime = self.choice([None, -5, 0, 0.4, 0.5, 30, 60, 200, 7200])
                    finished_at = (
                        None
                        if runtime is None
                        else started_at + timedelta(seconds=runtime)
                    )
                    status = self.choice(["OK"] * 3 + ["ERROR"] * 6 + ["RUNNING", "ok"])
                    outcome = (
                        self.choice(ERROR_MESSAGES),
                        self.small(),
                        self.choice([None, True, False]),
                    )
                    yield self.id(), table, task, started_at, finished_at, status, *outcome

    def skew(self):
        return self.choice([0, 0, 0, 1, 3600, -18_000])

    def change(self, log_times):
        observed_at = self.choice([self.moment(), self.choice(log_times)])
        source_ts = self.stamp()
        change_type = self.choice(["I", "U", "U", "U", "U", "U", "D", "D", "X", ""])
        if self.random() < 0.3:
            source_ts = WATERMARK
        computed_latency = (
            source_ts and int((observed_at - source_ts).total_seconds()) + self.skew()
        )
        latency = self.choice(
            [None, -7, 1800, 1801, 1900, computed_latency, computed_latency]
        )
        return (
            self.id(),
            self.table(),
            change_type,
            self.key_text(),
            source_ts,
            self.flag(),
            observed_at,
            latency,
        )

    def captures(self):
        start = datetime(2024, 3, 10, 1, 45, 2, 27_000)
        timestamps = [None] + [
            start + timedelta(seconds=s) for s in (-61, -60, -59, 0, 540, 600, 601)
        ]

        def generate_row(key, num_timestamps):
            payload = (
                self.small(),
                self.text(),
                self.choice([None, Decimal("1.50")]),
                self.small(),
            )
            return key, *payload, self.choice(timestamps[:num_timestamps]), self.flag()

        rows_by_key = {}
        for capture_index, minutes in enumerate(
            [0, 1, 5, 6, 15, 20, 21, 30, 30.5, 44, 45, 46]
        ):
            num_timestamps = self.choice([3, 5, 5, 7, 8])
            for key in self.sample([None, *range(10 + 4 * capture_index)], 9):
                rows_by_key[key] = [
                    generate_row(key, num_timestamps)
                    for _ in range(self.choice([1, 1, 2, 3]))
                ]
            visible_rows = [
                r for rows in rows_by_key.values() if self.random() < 0.8 for r in rows
            ]
            for key, *values, source_ts, cdc_flag in visible_rows + visible_rows[:2]:
                if (
                    source_ts
                    in timestamps[: 1 if capture_index == 6 else num_timestamps]
                ):
                    yield key, start + timedelta(
                        minutes=minutes
                    ), *values, source_ts, cdc_flag

    def copy_of(self, note):
        key, req_id, text, _, source_ts, _ = note
        equivalent_iso_ts = (
            source_ts and (source_ts + timedelta(hours=2)).isoformat() + "+02:00"
        )
        return (
            self.choice([key, key, self.key()]),
            self.choice([req_id, req_id, self.small()]),
            self.choice([text, text, self.text()]),
            self.choice([equivalent_iso_ts, *self.sample(TIMESTAMP_STRINGS, 3)]),
            AS_OF - timedelta(days=self.choice([1, 1, 2])),
        )
