"""A blocked Bloom filter over the seen keys, stored as a regular table.

Each key hashes to one block of 16 words and sets one bit in each word (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Each block is a row, so the
filter is built by an aggregation, probed by a join, and never has to fit on one machine. With 40
keys per block it uses 3.4 bytes per key and has a false positive rate of about 1 in 50,000.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwatch.model import ROW_KEY
from stampwatch.operators.detection import distinct_keys, drop_null_keys
from stampwatch.operators.profiling import estimate_distinct

WORDS = [f"word_{index}" for index in range(16)]
KEYS_PER_BLOCK = 40

# A filter with this many blocks takes 34 MB; larger ones are not broadcast.
MAX_BROADCAST_BLOCKS = 250_000


def _with_block_and_hashes(keys: DataFrame, block_count: int) -> DataFrame:
    """Add each key's block index and two hashes that each supply eight bit positions."""
    block_hash, low_hash, high_hash = (
        F.xxhash64(F.lit(seed), *ROW_KEY) for seed in range(3)
    )
    hash_columns = {
        "block": F.pmod(block_hash, F.lit(block_count)),
        "_0": low_hash,
        "_1": high_hash,
    }
    return keys.select(*ROW_KEY).withColumns(hash_columns)


def _bit_mask(place: int) -> Column:
    """Return a key's bit mask for the word at index `place`. Requires `_with_block_and_hashes`."""
    hash_index, byte_index = divmod(place, 8)
    return F.expr(
        f"shiftleft(1L, int(shiftright(_{hash_index}, {8 * byte_index}) & 63))"
    )


def build_key_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter over `keys`, sized by a first pass that estimates their cardinality."""
    estimate = estimate_distinct(keys.select(F.xxhash64(*ROW_KEY).alias("key"))).first()
    block_count = (estimate.approx_distinct if estimate else 0) // KEYS_PER_BLOCK + 1
    return (
        _with_block_and_hashes(keys, block_count)
        .groupBy("block")
        .agg(
            *[
                F.bit_or(_bit_mask(index)).alias(word)
                for index, word in enumerate(WORDS)
            ]
        )
        .withColumn("block_count", F.lit(block_count).cast("long"))
    )


def keys_not_in_filter(rows: DataFrame, key_filter: DataFrame) -> DataFrame:
    """Return the distinct keys in `rows` that are definitely not in the stored Bloom filter.

    A small filter is broadcast, so only new keys are shuffled. For a larger filter, the keys are
    deduplicated first and then joined on `block`, which is hash-based and so avoids skew.
    """
    size_row = key_filter.select("block_count").first()
    if size_row is None:
        return distinct_keys(rows)
    all_bits_set = reduce(
        and_,
        [
            F.col(word).bitwiseAND(_bit_mask(index)) != 0
            for index, word in enumerate(WORDS)
        ],
    )

    def find_absent_keys(keys, blocks):
        probed = _with_block_and_hashes(keys, size_row.block_count).join(
            blocks, "block", "left"
        )
        return probed.where(~all_bits_set.eqNullSafe(True)).select(*ROW_KEY)

    if size_row.block_count <= MAX_BROADCAST_BLOCKS:
        return find_absent_keys(
            drop_null_keys(rows), F.broadcast(key_filter)
        ).distinct()
    return find_absent_keys(distinct_keys(rows), key_filter)
