"""Hamming-distance similarity search over 64-bit fingerprints, using the pigeonring principle.

Split two fingerprints that differ in at most d bits into m segments arranged in a ring. There is
then a start position from which every chain of l consecutive segments has at most l * d / m
differing bits. See Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity
search", 2018.

Such a chain has m - d equal segments in one of a few layouts. Fingerprints become a candidate pair
only if they match on the segments of a layout. The chain's bit budgets then prune candidates before
the full distance check.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.llm.tasks import ship_library
from stampwatch.operators.joins import lookup_join, sparse_salted_join
from stampwatch.state.folders import PersistFn

FINGERPRINT_BITS = 64

# Shuffling one row costs about as much as this many pair comparisons.
PAIRS_PER_ROW = 200

TILE_KEY = ["layout", "key", "low", "high"]


@dataclass(frozen=True)
class Ring:
    segments: int
    max_distance: int

    @classmethod
    def worth_trying(cls, num_fingerprints: int, max_distance: int) -> list["Ring"]:
        """Return the cheapest ring for uniformly distributed fingerprints, then all larger rings.

        More segments give wider keys and fewer false-positive candidates, but more layouts to
        shuffle. All rings find the same matching pairs.
        """
        if not 0 <= max_distance < FINGERPRINT_BITS:
            raise ValueError(
                f"the distance must be from 0 to {FINGERPRINT_BITS - 1} bits"
            )
        # Unless m and the distance are coprime, some layouts are needed from several starts.
        sizes = (
            m
            for m in range(max_distance + 1, FINGERPRINT_BITS + 1)
            if math.gcd(m, max_distance) == 1
        )
        rings = [cls(segments, max_distance) for segments in sizes]
        return rings[
            rings.index(min(rings, key=lambda ring: ring.work(num_fingerprints))) :
        ]

    def work(self, num_fingerprints: int) -> float:
        """Estimate the search cost in pair comparisons, for uniformly distributed fingerprints."""
        key_bits = (
            FINGERPRINT_BITS * (self.segments - self.max_distance) / self.segments
        )
        num_rows = num_fingerprints * math.comb(self.segments, self.max_distance)
        return num_rows * (PAIRS_PER_ROW + num_fingerprints / 2 ** (key_bits + 1))

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: range | tuple[int, ...]) -> int:
        """Return the bitmask covering the segments at the given offsets from `start`."""
        indices = [(start + offset) % self.segments for offset in offsets]
        boundaries = [
            1 << (FINGERPRINT_BITS * i // self.segments)
            for i in range(self.segments + 1)
        ]
        return sum(boundaries[i + 1] - boundaries[i] for i in indices)

    def layouts(self) -> list[tuple[int, int]]:
        """Return (start, key mask) for each valid placement of a chain's first equal segments.

        Each differing segment that precedes an equal one uses at least one bit of the budget.
        """
        return [
            (start, self.mask(start, equal_offsets))
            for equal_offsets in combinations(
                range(self.segments), self.segments - self.max_distance
            )
            if all(
                offset - rank <= self.budget(offset)
                for rank, offset in enumerate(equal_offsets)
            )
            for start in range(self.segments)
        ]

    def chain_masks(self) -> np.ndarray:
        """Return chain bitmasks indexed by [length, layout], excluding the full ring length."""
        starts = [start for start, _ in self.layouts()]
        lengths = range(self.segments)
        return np.array(
            [[self.mask(s, range(n)) for s in starts] for n in lengths], np.uint64
        )


class FingerprintBuckets(NamedTuple):
    """A ring, its `keyed` fingerprints, the `hot` keys with block counts, and the search cost."""

    ring: Ring
    keyed: DataFrame
    hot: DataFrame
    work: float


def select_cheapest_buckets(
    fingerprints: DataFrame,
    max_distance: int,
    persist: PersistFn,
    block_size: int = 1024,
) -> FingerprintBuckets:
    """Bucket distinct, persisted `fingerprint` values using the ring with the lowest cost.

    Pages generated from the same template share many bits, which skews a few buckets. Bucket sizes
    are therefore measured, and larger rings are tried as long as they could be cheaper.
    """
    count, best = fingerprints.count(), None
    for ring in Ring.worth_trying(count, max_distance):
        if best and best.work <= ring.work(count):
            break
        candidate = build_buckets(fingerprints, count, ring, persist, block_size)
        best = candidate if not best or candidate.work < best.work else best
    return best


def build_buckets(
    fingerprints: DataFrame, count: int, ring: Ring, persist: PersistFn, block_size: int
) -> FingerprintBuckets:
    masks = (
        np.array([mask for _, mask in ring.layouts()], np.uint64)
        .view(np.int64)
        .tolist()
    )
    keys = F.expr(f"array({', '.join(f'fingerprint & {mask}L' for mask in masks)})")
    keyed = fingerprints.select(
        "fingerprint", F.posexplode(keys).alias("layout", "key")
    )
    num_blocks = F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    hot_keys = persist(
        keyed.groupBy("layout", "key").agg(num_blocks).where("blocks > 1")
    )
    tiled_rows = block_size * (hot_keys.agg(F.sum(F.pow("blocks", 2))).first()[0] or 0)
    return FingerprintBuckets(
        ring,
        keyed,
        hot_keys,
        ring.work(count) + tiled_rows * (PAIRS_PER_ROW + block_size),
    )


def find_spanning_edges(buckets: FingerprintBuckets) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the set of all matching pairs.

    To handle skew, each hot bucket is split into blocks and every pair of blocks forms a tile. This
    spreads the bucket across tasks without missing any pair. Each tile emits a spanning forest of
    its matching pairs, so it has fewer edges than rows.
    """
    ring, keyed, hot_keys, _ = buckets
    ship_library(keyed.sparkSession)
    with_block_counts = lookup_join(
        keyed,
        hot_keys,
        ["layout", "key"],
        "fingerprint",
        "left",
        otherwise=sparse_salted_join,
    ).fillna({"blocks": 1})
    block_id = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    tiled = (
        with_block_counts.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .where((F.col("other") != block_id) | (F.col("blocks") == 1))
        .withColumns(
            {"low": F.least(block_id, "other"), "high": F.greatest(block_id, "other")}
        )
        .select(*TILE_KEY, "fingerprint")
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain_masks = ring.chain_masks()
        for rows in _iter_complete_tiles(batches):
            yield _build_spanning_forest(rows, ring, chain_masks)

    return (
        tiled.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
        .mapInArrow(emit_edges, "a long, b long")
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted rows as matrices, splitting only at tile boundaries."""
    carryover = np.empty((0, len(TILE_KEY) + 1), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate(
            [carryover, np.column_stack([c.to_numpy() for c in batch.columns])]
        )
        last_tile_start = (rows[:, :-1] == rows[-1, :-1]).all(axis=1).argmax()
        yield rows[:last_tile_start]
        carryover = rows[last_tile_start:]
    yield carryover


def _build_spanning_forest(
    rows: np.ndarray, ring: Ring, chain_masks: np.ndarray
) -> pa.RecordBatch:
    """Build each tile's spanning forest, comparing rows at offsets 1, 2, ... in all tiles at once."""
    layouts = rows[:, 0]
    fingerprints = np.ascontiguousarray(rows[:, -1])
    tile_ids = np.cumsum((rows[:, :-1] != np.roll(rows[:, :-1], 1, axis=0)).any(axis=1))
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(rows))
    active = np.arange(len(rows))
    offset = 1
    while len(active := active[active + offset < tile_ends[active]]):
        left = active
        diff_bits = bits[active] ^ bits[active + offset]
        for length in range(2, ring.segments):
            chain_distance = np.bitwise_count(
                diff_bits & chain_masks[length][layouts[left]]
            )
            within_budget = chain_distance <= ring.budget(length)
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        matched = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = _union_pairs(roots, matched, matched + offset)
        offset += 1
    is_non_root = roots != np.arange(len(rows))
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each (`left`, `right`) pair with vectorised union-find and return every row's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
