"""Pack tokenised documents into fixed-length training sequences with balanced attention cost."""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.llm.characters import lengths_to_offsets
from stampwatch.llm.tasks import ROW_OVERHEAD_BYTES, ship_library, iter_text_slices
from stampwatch.llm.tokenizing import ID, Encoder

# Each task packs several pools so that it can reuse its cache of encoded words.
BYTES_PER_TASK = 96 << 20

# A sequence id stores the pool id in its high bits and the index within the pool in the low bits.
POOL_ID_SHIFT = 32


class DocumentSegment(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def make_attention_cost_fn(model_width: int) -> Callable[[int], float]:
    """Return the cost function for n self-attending tokens, in units of one token's linear cost.

    A transformer layer of width w takes 24 n w^2 operations for its linear layers and 4 n^2 w for
    attention.
    """
    return lambda tokens: tokens + tokens * tokens / (6 * model_width)


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost_fn: Callable[[int], float]
) -> Iterator[DocumentSegment]:
    """Assign documents, longest first, to the lowest-cost sequence with enough free space.

    Uses the minimum number of sequences that can hold all tokens. A document that fits nowhere is
    split: it fills the sequence with the most free space, and the remainder is requeued as a
    shorter document. Ties are broken by lowest index.
    """
    pending = [
        (-length, document, 0) for document, length in enumerate(lengths) if length
    ]
    heapq.heapify(pending)
    # Lengths never increase, so a sequence moves from `by_space` to the `candidates` heap once the
    # current length fits its free space.
    by_space = [
        (-capacity, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))
    ]
    candidates = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        length = -neg_length
        while by_space and (-by_space[0][0] >= length or not candidates):
            neg_space, total_cost, sequence = heapq.heappop(by_space)
            heapq.heappush(candidates, (total_cost, sequence, -neg_space))
        total_cost, sequence, space = heapq.heappop(candidates)
        segment_length = min(length, space)
        yield DocumentSegment(
            document, start, segment_length, sequence, capacity - space
        )
        if segment_length < length:
            heapq.heappush(
                pending, (segment_length - length, document, start + segment_length)
            )
        if segment_length < space:
            heapq.heappush(
                by_space,
                (
                    segment_length - space,
                    total_cost + cost_fn(segment_length),
                    sequence,
                ),
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    sequence_length: int = 1024,
    end_id: int = 0,
    model_width: int = 768,
    pool_bytes: int = 2 << 20,
) -> DataFrame:
    """Tokenise documents and pack them with `pack_balanced`, returning one row per segment.

    Each segment has `doc_id`, `start` within its document, `length`, `ids`, `doc_tokens`,
    `sequence_id`, `offset` within that sequence and `cost`. Token ids use the token file format of
    four little-endian bytes each. `end_id` is appended to every document, so a null or empty one
    yields only that token. Duplicate rows and rows with a null `doc_id` are packed like any other.

    Documents are hash-partitioned into pools of about `pool_bytes`, which mixes sources and
    scatters copies of a text. Each pool is packed independently, with less than one sequence of
    padding. The result does not depend on partitioning or task retries. Sequence ids are unique
    but not consecutive.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    ship_library(spark)
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 1
    num_pools = math.ceil(total_bytes / pool_bytes)
    num_partitions = min(
        num_pools,
        max(
            math.ceil(total_bytes / BYTES_PER_TASK),
            spark.sparkContext.defaultParallelism,
        ),
    )
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    packer = _PoolPacker(tokenizer_bc, sequence_length, end_id, model_width)
    schema = (
        f"doc_id {texts.schema[0].dataType.simpleString()}, start long, length long,"
        " ids binary, doc_tokens long, sequence_id long, offset long, cost double"
    )
    pooled = texts.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_pools))
    )
    by_pool = pooled.repartition(num_partitions, "pool").groupBy("pool")
    return by_pool.applyInArrow(lambda pool: packer.pack(pool), schema)


def assemble_sequences(
    segments: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded `input_ids`, `cost` and attention-mask `lengths`."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("cost").alias("cost")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(concatenated_ids, sequence_length * ID.itemsize, padding).alias(
            "input_ids"
        ),
        F.col("pieces.length").alias("lengths"),
        "cost",
    )


class _PoolPacker:
    """Tokenises and packs pools. Each task gets its own copy and reuses one encoder across pools."""

    def __init__(
        self, tokenizer_bc: Broadcast, capacity: int, end_id: int, model_width: int
    ):
        self._definition = tokenizer_bc
        self._capacity = capacity
        self._end_id = end_id
        self._cost = make_attention_cost_fn(model_width)

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self._definition.value)

    def pack(self, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        batches = [
            self._encoder.encode(texts) for texts in iter_text_slices(pool["text"])
        ]
        lengths = np.concatenate([batch.lengths for batch in batches]) + 1
        ids = np.concatenate(
            [np.insert(b.values, b.bounds[1:], self._end_id) for b in batches]
        )
        rows = np.array(
            list(pack_balanced(lengths.tolist(), self._capacity, self._cost))
        )
        segments = DocumentSegment(
            *rows[np.argsort(DocumentSegment(*rows.T).sequence, kind="stable")].T
        )
        spans = zip(
            lengths_to_offsets(lengths)[segments.document] + segments.start,
            segments.length,
            strict=True,
        )
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(segments.document),
                "start": segments.start,
                "length": segments.length,
                "ids": [
                    ids[start : start + length].tobytes() for start, length in spans
                ],
                "doc_tokens": lengths[segments.document],
                "sequence_id": (pool["pool"][0].as_py() << POOL_ID_SHIFT)
                + segments.sequence,
                "offset": segments.offset,
                "cost": self._cost(segments.length),
            }
        )
