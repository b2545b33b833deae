"""Smoothed character n-gram models: counted in Spark, stored in sorted hash arrays, batch-scored.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.llm.characters import Sequences, hash_rows, windows
from stampwatch.llm.tasks import (
    to_list_array,
    ship_library,
    iter_text_slices,
    to_matrix,
)

# Start-of-text padding symbol. It is outside the Unicode range, so no character collides with it.
START = sys.maxunicode + 1

POSITIONS_AT_ONCE = 1 << 21

# Fixed-point units per bit. Costs are summed as integers so totals do not depend on batching.
BIT_UNITS = 1 << 16

Normalizer = Callable[[list[str]], Sequences]


@dataclass(frozen=True)
class Counts:
    """Distinct n-grams of a single order, stored as rows of code points, and their counts."""

    grams: np.ndarray
    counts: np.ndarray

    def shortened(self, weights: np.ndarray) -> "Counts":
        """Drop the first character of each n-gram and sum the weights per remaining suffix."""
        grams, inverse = _unique_rows(self.grams[:, 1:])
        return Counts(grams, np.bincount(inverse, weights))

    def by_context(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the total count and number of distinct successors of each n-gram's context."""
        _, context_ids = _unique_rows(self.grams[:, :-1])
        return (
            np.bincount(context_ids, self.counts)[context_ids],
            np.bincount(context_ids)[context_ids],
        )


@dataclass(frozen=True)
class SortedHashes:
    """A lookup table from n-grams to values, using binary search on sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, values: np.ndarray) -> "SortedHashes":
        hashes, first_idx = np.unique(hash_rows(grams), return_index=True)
        return cls(hashes, values[first_idx].astype(np.float32))

    def get(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the n-grams that were found, and their values (zero if missing)."""
        query_hashes = hash_rows(grams)
        idx = np.minimum(
            np.searchsorted(self.hashes, query_hashes), len(self.hashes) - 1
        )
        found = self.hashes[idx] == query_hashes
        return found, np.where(found, self.values[idx], 0)


@dataclass(frozen=True)
class CharacterModel:
    """N-gram costs and context backoff costs in bits, per order, starting with unigrams."""

    levels: tuple[tuple[SortedHashes, SortedHashes], ...] = ()

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        total = np.zeros(len(grams))
        unseen = np.arange(len(grams))
        for order in range(len(self.levels), 0, -1):
            ngram_costs, backoff_costs = self.levels[order - 1]
            found, bits = ngram_costs.get(grams[unseen, -order:])
            total[unseen] += bits
            unseen = unseen[~found]
            total[unseen] += backoff_costs.get(grams[unseen, -order:-1])[1]
        total[unseen] += np.log2(START)
        return total

    def extended(
        self, grams: np.ndarray, discounted: np.ndarray, backoff: np.ndarray
    ) -> "CharacterModel":
        """Return a model one order higher, with P = `discounted` + `backoff` * this model's P."""
        probabilities = discounted + backoff * np.exp2(-self.bits(grams))
        ngram_costs = SortedHashes.of(grams, -np.log2(probabilities))
        backoff_costs = SortedHashes.of(grams[:, :-1], -np.log2(backoff))
        return CharacterModel((*self.levels, (ngram_costs, backoff_costs)))


def kneser_ney(level: Counts) -> CharacterModel:
    """Build an interpolated Kneser-Ney model, using continuation counts for the lower orders."""
    if level.grams.shape[1] == 0:
        return CharacterModel()
    lower_model = kneser_ney(level.shortened(np.ones(len(level.counts))))
    n1 = np.sum(level.counts == 1) + 1
    n2 = np.sum(level.counts == 2) + 1
    discount = n1 / (n1 + 2 * n2)
    total, num_successors = level.by_context()
    discounted = (level.counts - discount) / total
    backoff = discount * num_successors / total
    return lower_model.extended(level.grams, discounted, backoff)


def build_variable_order_model(level: Counts, min_context_count: int) -> CharacterModel:
    """Build a Witten-Bell model, pruning contexts seen fewer than `min_context_count` times."""
    order = level.grams.shape[1]
    if order == 0:
        return CharacterModel()
    lower_model = build_variable_order_model(
        level.shortened(level.counts), min_context_count
    )
    total, num_successors = level.by_context()
    retained = (total >= min_context_count) | (order == 1)
    if not retained.any():
        return lower_model
    discounted = level.counts / (total + num_successors)
    backoff = num_successors / (total + num_successors)
    return lower_model.extended(
        level.grams[retained], discounted[retained], backoff[retained]
    )


def cross_entropies(models: Sequence[CharacterModel], texts: Sequences) -> np.ndarray:
    """Return bits per character as a (texts, models) matrix. Empty texts score 0."""
    order = max((len(model.levels) for model in models), default=1)
    bounds = texts.bounds + np.arange(len(texts) + 1) * (order - 1)
    totals = np.zeros((len(texts), len(models)), np.int64)
    for start, grams, inverse in _iter_ngram_chunks(texts, order):
        chunk_bounds = np.clip(bounds - start, 0, len(inverse))
        text_idx = np.flatnonzero(np.diff(chunk_bounds))
        for model_idx, model in enumerate(models):
            costs = np.where(
                grams[:, -1] == START, 0, np.rint(model.bits(grams) * BIT_UNITS)
            )
            position_costs = costs.astype(np.int64).take(inverse)
            totals[text_idx, model_idx] += np.add.reduceat(
                position_costs, chunk_bounds[text_idx]
            )
    return totals / (BIT_UNITS * np.maximum(texts.lengths, 1)[:, None])


def count_ngrams(
    sample: DataFrame, normalize: Normalizer, order: int
) -> dict[str, Counts]:
    """Count `text` n-grams per `label`. Collects to the driver, so the sample must be bounded."""
    return collect_ngrams(build_ngram_table(sample, normalize, order), order)


def build_ngram_table(
    examples: DataFrame, normalize: Normalizer, order: int
) -> DataFrame:
    """Return one row per `label` and `gram`, with its occurrence count `n` in `text`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch["label"]):
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    for _, grams, inverse in _iter_ngram_chunks(
                        normalize(texts), order
                    ):
                        labels = pa.repeat(label, len(grams))
                        gram_lists = to_list_array(grams.view("<i4"))
                        columns = {
                            "label": labels,
                            "gram": gram_lists,
                            "n": np.bincount(inverse),
                        }
                        yield pa.record_batch(columns).filter(grams[:, -1] != START)

    ship_library(examples.sparkSession)
    partial_counts = examples.mapInArrow(
        count_partition, "label string, gram array<int>, n long"
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def collect_ngrams(counts: DataFrame, order: int) -> dict[str, Counts]:
    """Collect the output of `build_ngram_table` by label. It must fit in driver memory."""
    table = counts.toArrow()
    labels = sorted(pc.unique(table["label"]).to_pylist())
    groups = {label: table.filter(pc.field("label") == label) for label in labels}
    return {
        label: Counts(
            to_matrix(group["gram"], order).astype(np.uint32), group["n"].to_numpy()
        )
        for label, group in groups.items()
    }


def distinct_ngrams(texts: Sequences, order: int) -> np.ndarray:
    """Return the distinct n-grams of one or more texts."""
    chunks = [
        grams[grams[:, -1] != START] for _, grams, _ in _iter_ngram_chunks(texts, order)
    ]
    return _unique_rows(np.concatenate(chunks))[0]


def _iter_ngram_chunks(
    texts: Sequences, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start offset, distinct n-grams and inverse indices of each chunk of positions.

    Each text is left-padded with `order - 1` START symbols. N-grams that end in START are padding
    artefacts and should be ignored.
    """
    grams = windows(
        np.insert(texts.values, np.repeat(texts.bounds[:-1], order - 1), START), order
    )
    for start in range(0, len(grams), POSITIONS_AT_ONCE):
        yield start, *_unique_rows(grams[start : start + POSITIONS_AT_ONCE])


def _unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and the inverse indices that map each input row to one of them."""
    encoded = pa.array(hash_rows(rows)).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_idx = np.empty(len(encoded.dictionary), np.intp)
    unique_idx[inverse] = np.arange(len(rows))
    return rows[unique_idx], inverse
