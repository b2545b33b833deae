"""Character n-gram models too large to broadcast, smoothed in Spark and applied with joins."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.llm.ngrams import (
    START,
    CharacterModel,
    Normalizer,
    SortedHashes,
    cross_entropies,
    distinct_ngrams,
)
from stampwatch.llm.tasks import (
    to_list_array,
    ship_library,
    iter_text_slices,
    to_matrix,
)
from stampwatch.state.folders import PersistFn

# Texts are hash-partitioned into blocks of roughly this many characters.
BLOCK_CHARS = 1 << 18


@dataclass(frozen=True)
class StoredNgramModels:
    """One `build_variable_order_model` model per label, as persisted `build_ngram_table` output."""

    counts: DataFrame
    labels: tuple[str, ...]
    order: int
    min_context_count: int

    def bits(self, requests: DataFrame, keep: PersistFn) -> DataFrame:
        """Add `bits` to persisted `requests`: each `gram`'s per-label surprisal, even if unseen."""
        label_counts = (
            F.when(F.col("label") == label, F.col("n")).otherwise(0).alias(f"label{i}")
            for i, label in enumerate(self.labels)
        )
        grams = self.counts.unionByName(
            requests.select("gram"), allowMissingColumns=True
        )
        smoothed = self._probabilities(
            grams.select("gram", *label_counts), self.order, keep
        )
        bits = F.array(*(-F.log2(col_name) for col_name in smoothed.columns[1:]))
        surprisals = smoothed.select(
            F.xxhash64("gram").alias("key"), bits.alias("bits")
        )
        return requests.join(surprisals, F.xxhash64("gram") == F.col("key")).drop("key")

    def _probabilities(
        self, counts: DataFrame, order: int, keep: PersistFn
    ) -> DataFrame:
        """Convert every count column to Witten-Bell probabilities, one row per distinct `gram`.

        Skew is bounded: no context or lower-order n-gram has more rows than the alphabet size.
        """
        count_cols = counts.columns[1:]
        gram_counts = keep(
            counts.groupBy("gram").agg(
                *(F.sum(col_name).alias(col_name) for col_name in count_cols)
            )
        )
        context_window = Window.partitionBy(F.xxhash64(F.slice("gram", 1, order - 1)))
        if order == 1:
            min_count, backoff = 1, dict.fromkeys(count_cols, F.lit(1 / START))
        else:
            min_count, backoff = max(self.min_context_count, 1), F.col("lower")
            suffix = F.slice("gram", 2, order - 1)
            lower_order = self._probabilities(
                gram_counts.withColumn("gram", suffix), order - 1, keep
            )
            lower_order = lower_order.select(
                F.xxhash64("gram").alias("key"), F.struct(*count_cols).alias("lower")
            )
            gram_counts = gram_counts.join(
                lower_order, F.xxhash64(suffix) == F.col("key")
            )

        def smooth_counts(col_name: str) -> Column:
            total = F.sum(col_name).over(context_window)
            num_successors = F.count_if(F.col(col_name) > 0).over(context_window)
            interpolated = (F.col(col_name) + num_successors * backoff[col_name]) / (
                total + num_successors
            )
            return (
                F.when(total >= min_count, interpolated)
                .otherwise(backoff[col_name])
                .alias(col_name)
            )

        return gram_counts.select("gram", *map(smooth_counts, count_cols))


def cross_entropies_via_join(
    models: StoredNgramModels, texts: DataFrame, normalize: Normalizer, keep: PersistFn
) -> DataFrame:
    """Return each distinct `text` with its per-label `entropies`, as in `cross_entropies`.

    N-grams are deduplicated per block of texts before the join, so frequent ones cause no skew.
    """
    order = models.order
    num_labels = len(models.labels)

    def extract_block_ngrams(block: pa.Table) -> pa.Table:
        text_slices = iter_text_slices(block["text"])
        grams = np.concatenate(
            [
                distinct_ngrams(normalize(text_slice), order)
                for text_slice in text_slices
            ]
        )
        block_ids = pa.repeat(block["block"][0], len(grams))
        return pa.table({"block": block_ids, "gram": to_list_array(grams.view("<i4"))})

    def score_block(block: pa.Table, surprisals: pa.Table) -> pa.Table:
        grams = to_matrix(surprisals["gram"], order).astype(np.uint32)
        lookups = (
            SortedHashes.of(grams, bits)
            for bits in to_matrix(surprisals["bits"], num_labels).T
        )
        # The highest order covers every n-gram in the block, so lower orders have no effect.
        block_models = [
            CharacterModel(((lookup, lookup),) * order) for lookup in lookups
        ]
        entropies = [
            cross_entropies(block_models, normalize(text_slice))
            for text_slice in iter_text_slices(block["text"])
        ]
        return pa.table(
            {
                "text": block["text"],
                "entropies": to_list_array(np.concatenate(entropies)),
            }
        )

    ship_library(texts.sparkSession)
    texts = keep(texts.select("text").distinct())
    total_chars = texts.agg(F.sum(F.length("text") + order)).first()[0] or 0
    partitioned = texts.withColumn(
        "block", F.pmod(F.hash("text"), F.lit(total_chars // BLOCK_CHARS + 1))
    )
    blocks = partitioned.groupBy("block")
    requests = keep(
        blocks.applyInArrow(extract_block_ngrams, "block int, gram array<int>")
    )
    cogrouped = blocks.cogroup(models.bits(requests, keep).groupBy("block"))
    return cogrouped.applyInArrow(score_block, "text string, entropies array<double>")
