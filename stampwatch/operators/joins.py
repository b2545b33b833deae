"""Skew-resistant joins that broadcast only inputs known to be small enough."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwatch.functions import ColumnOrName

SALTS = 32
SPARSE_SALTS = 4096

# Broadcast limits for lookup table rows and for 8-byte hashes.
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_HASHES = 1_000_000


def salt(spread_by: ColumnOrName) -> Column:
    """Return a deterministic salt in `[0, SALTS)`. `spread_by` should vary within a hot key."""
    return F.pmod(F.hash(spread_by), F.lit(SALTS))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a much smaller table, spreading each join key over `SALTS` tasks."""
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return (
        rows.withColumn("_salt", salt(spread_by))
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )


def sparse_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join like `salted_join`, but allow a lookup table as large as `rows`.

    Each lookup row is replicated only for the salts that occur with its join key: once for a key
    with one row, up to `SPARSE_SALTS` times for a hot key. `rows` is scanned twice.
    """
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.hash(spread_by), F.lit(SPARSE_SALTS))
    )
    salted_lookup = salted_rows.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
    size: int | None = None,
    otherwise: Callable[..., DataFrame] = salted_join,
) -> DataFrame:
    """Join `rows` to a materialized lookup table, broadcasting it if it is small enough.

    Larger tables fall back to the salted join given as `otherwise`. The lookup table is counted
    unless `size` provides an upper bound on its row count.
    """
    if (lookup.count() if size is None else size) <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(on), how)
    return otherwise(rows, lookup, on, spread_by, how)


def prefilter_history(
    history: DataFrame, candidates: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop nearly all `history` rows that match no candidate, for tables with few candidates.

    A poll usually checks a few new rows against billions of history rows. An anti join can only
    broadcast the history side, so it would shuffle all of it; a broadcast semi join on key hashes
    filters it during the scan instead. If there are too many candidates to broadcast, the tables
    with the most candidates keep their full history. Tables with no candidates are pruned by name.
    `candidates` is scanned an extra time to count it, so it must not change between scans.
    """
    counts = sorted(
        candidates.groupBy("target_table").count().collect(), key=lambda row: row[1]
    )
    running_totals = zip(counts, accumulate(count for _, count in counts), strict=True)
    large_tables = [
        table for (table, _), total in running_totals if total > MAX_BROADCAST_HASHES
    ]
    small_tables = [table for table, _ in counts[: len(counts) - len(large_tables)]]
    is_small, is_large = (
        F.col("target_table").isin(tables) for tables in (small_tables, large_tables)
    )
    key_hash = F.xxhash64(*on)
    candidate_hashes = F.broadcast(
        candidates.where(is_small).select(key_hash.alias("_wanted"))
    )
    filtered = history.where(is_small).join(
        candidate_hashes, key_hash == F.col("_wanted"), "left_semi"
    )
    return filtered.union(history.where(is_large)) if large_tables else filtered
