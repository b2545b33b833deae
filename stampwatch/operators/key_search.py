"""Discover candidate keys: the minimal column sets that identify a source's rows."""

from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from itertools import batched
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from stampwatch.frames import create_local_df
from stampwatch.functions.keys import row_hash
from stampwatch.model import COUNT, TEXT, build_schema
from stampwatch.operators.joins import lookup_join, sparse_salted_join
from stampwatch.operators.profiling import estimate_distinct
from stampwatch.session import parallel_map
from stampwatch.state.folders import PersistFn, scratch_space

ColumnSet = frozenset[int]

RESULT_SCHEMA = build_schema(
    key_columns=TEXT, column_count=IntegerType(), distinct_keys=COUNT, row_count=COUNT
)

SETS_PER_SCAN = 128

# Skip the exact count if a set's estimate misses the threshold by this much (ten standard errors).
ESTIMATE_MARGIN = 0.04

# Minimum uniqueness for a column to be used as an anchor; see `_DistinctCounter`.
ANCHOR_UNIQUENESS = 0.8


def find_candidate_keys(
    source: DataFrame,
    min_uniqueness: Fraction = Fraction("0.995"),
    max_columns: int | None = None,
) -> DataFrame:
    """Find every minimal column set that meets `min_uniqueness`. Null counts as one value.

    The search is breadth-first and extends only non-key sets, each with the columns that follow
    it in search order. A branch is pruned if adding all of those columns would still not form a
    key. The cost therefore scales with the number of keys and near-keys, not of all column sets.
    """
    spark, names = source.sparkSession, source.columns
    counter = _DistinctCounter(source.toDF(*map(_column_alias, range(len(names)))))
    if not counter.row_count:
        return create_local_df(spark, [], RESULT_SCHEMA)
    column_bounds = counter.at_most([frozenset([index]) for index in range(len(names))])
    checker = _UniquenessChecker(
        counter, min_uniqueness * counter.row_count, column_bounds
    )
    keys = checker.keys_among(column_bounds)
    # Put high-cardinality columns first, so later branches have too few values and get pruned.
    non_keys = sorted(
        set(column_bounds) - set(keys),
        key=lambda column: (-column_bounds[column], *column),
    )

    def contains_key(columns):
        return any(key <= columns for key in keys)

    with scratch_space(spark) as persist:
        anchor_threshold = ANCHOR_UNIQUENESS * counter.row_count
        counter.anchor_on(
            [
                column
                for column in non_keys
                if column_bounds[column] >= anchor_threshold
            ],
            persist,
        )
        branches = {frozenset(): non_keys}
        for _ in range(1, max_columns or len(names)):
            expanded = {}
            for head, tail in branches.items():
                extensions = [
                    column for column in tail if not contains_key(head | column)
                ]
                expanded |= {
                    head | column: extensions[i + 1 :]
                    for i, column in enumerate(extensions[:-1])
                }
            maximal_sets = {head: head.union(*tail) for head, tail in expanded.items()}
            superkeys = checker.keys_among(
                s for s in maximal_sets.values() if not contains_key(s)
            )
            branches = {
                h: expanded[h]
                for h, s in maximal_sets.items()
                if s in superkeys or contains_key(s)
            }
            candidates = (
                head | column for head, tail in branches.items() for column in tail
            )
            keys |= checker.keys_among(s for s in candidates if not contains_key(s))

    rows = [
        (
            ",".join(sorted(names[index] for index in key)),
            len(key),
            distinct_count,
            counter.row_count,
        )
        for key, distinct_count in keys.items()
    ]
    return create_local_df(spark, rows, RESULT_SCHEMA)


class _DistinctCounter:
    """Counts the distinct values of column sets.

    A row that is unique in one column is also unique in every set containing that column. A set
    that contains a nearly unique *anchor* column therefore only needs to be counted on rows with
    a duplicate anchor value (the stripped partitions of Huhtala et al., 1999).
    """

    def __init__(self, rows: DataFrame):
        self._rows, self.row_count = rows, rows.count()
        self._suspects = {frozenset(): (rows, self.row_count)}

    def anchor_on(self, anchors: Sequence[ColumnSet], keep: PersistFn) -> None:
        """Persist the rows with duplicate values in each anchor column. Pass the most unique first."""

        def persist_duplicates(anchor):
            hashed = self._rows.withColumn("value", row_hash([_column_alias(*anchor)]))
            duplicate_hashes = keep(
                hashed.groupBy("value").count().where("count > 1").drop("count")
            )
            row_struct = F.struct(*self._rows.columns)
            duplicates = lookup_join(
                hashed,
                duplicate_hashes,
                ["value"],
                row_struct,
                otherwise=sparse_salted_join,
            )
            rows = keep(duplicates.drop("value"))
            return anchor, (rows, rows.count())

        self._suspects = (
            dict(parallel_map(persist_duplicates, anchors)) | self._suspects
        )

    def exactly(self, sets: Sequence[ColumnSet]) -> dict[ColumnSet, int]:
        return self._measure(_count_distinct, sets)

    def at_most(self, sets: Sequence[ColumnSet]) -> dict[ColumnSet, float]:
        return self._measure(_estimate_distinct_upper_bounds, sets)

    def _measure(self, count_fn: Callable, sets: Sequence[ColumnSet]) -> dict:
        sets_by_anchor = defaultdict(list)
        for columns in sets:
            sets_by_anchor[next(filter(columns.issuperset, self._suspects))].append(
                columns
            )

        def count_for_anchor(anchor):
            rows, subset_count = self._suspects[anchor]
            distinct_counts = count_fn(rows, sets_by_anchor[anchor])
            return {
                columns: self.row_count - subset_count + n
                for columns, n in distinct_counts.items()
            }

        return dict(ChainMap(*parallel_map(count_for_anchor, sets_by_anchor)))


class _UniquenessChecker:
    """Checks which column sets have enough distinct values, running the cheapest checks first.

    An exact count shuffles the source, so sets with too few possible values and subsets of failed
    sets are pruned first. The rest are estimated in batches, one scan per batch, and only those
    whose upper bound reaches the threshold are counted exactly.
    """

    def __init__(
        self,
        counter: _DistinctCounter,
        min_distinct: Fraction,
        column_bounds: dict[ColumnSet, float],
    ):
        self._counter = counter
        self._needed = min_distinct
        self._bounds = dict(column_bounds)
        self._counts = {}

    def keys_among(self, sets: Iterable[ColumnSet]) -> dict[ColumnSet, int]:
        """Return the sets that meet the uniqueness threshold, with their exact distinct counts."""
        keys = {}
        for batch in batched(filter(self._may_pass, sets), SETS_PER_SCAN):
            self._bounds |= self._counter.at_most(
                [s for s in batch if s not in self._bounds]
            )
            candidates = [s for s in batch if self._bounds[s] >= self._needed]
            exact_counts = self._counter.exactly(
                [s for s in candidates if s not in self._counts]
            )
            self._bounds, self._counts = (
                self._bounds | exact_counts,
                self._counts | exact_counts,
            )
            keys |= {
                s: self._counts[s]
                for s in candidates
                if self._counts[s] >= self._needed
            }
        return keys

    def _may_pass(self, columns: ColumnSet) -> bool:
        max_distinct = prod(self._bounds[frozenset([index])] for index in columns)
        failed_sets = (
            other for other, count in self._counts.items() if count < self._needed
        )
        return max_distinct >= self._needed and not any(
            columns <= other for other in failed_sets
        )


def _column_alias(place: int) -> str:
    return f"column_{place}"


def _estimate_distinct_upper_bounds(
    source: DataFrame, sets: Sequence[ColumnSet]
) -> dict[ColumnSet, float]:
    column_hashes = source.select(
        *[row_hash([name]).alias(name) for name in source.columns]
    )
    set_hashes = column_hashes.selectExpr(
        *[
            f"xxhash64({', '.join(map(_column_alias, s))}) AS set_{i}"
            for i, s in enumerate(sets)
        ]
    )
    estimates = estimate_distinct(set_hashes).collect()
    return {
        sets[row.place]: row.approx_distinct * (1 + ESTIMATE_MARGIN)
        for row in estimates
    }


def _count_distinct(
    source: DataFrame, sets: Sequence[ColumnSet]
) -> dict[ColumnSet, int]:
    used_columns = sorted(frozenset().union(*sets))
    groups = source.groupingSets(
        [list(map(_column_alias, s)) for s in sets], *map(_column_alias, used_columns)
    )
    counts = dict(
        groups.agg(F.grouping_id().alias("id")).groupBy("id").count().collect()
    )

    def grouping_id(columns):
        return sum(
            1 << bit
            for bit, index in enumerate(reversed(used_columns))
            if index not in columns
        )

    return {columns: counts[grouping_id(columns)] for columns in sets}
