"""Detect benchmark contamination with passage-level BM25 retrieval and exact n-gram overlap.

Benchmark items are indexed and broadcast. Each document's passages query the index within their
own partition, so the corpus is never shuffled and frequent words or passages cannot cause skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwatch.llm import characters
from stampwatch.llm.bm25 import BlockMaxIndex, bm25_weights
from stampwatch.llm.characters import (
    DIGIT,
    Sequences,
    lengths_to_offsets,
    hash_rows,
    windows,
)
from stampwatch.llm.tasks import to_struct_array, make_text_udf, temp_column_name
from stampwatch.operators.joins import lookup_join, sparse_salted_join
from stampwatch.state.folders import PersistFn, materialize, scratch_space

# Index word bigrams. Unigrams occur in too many passages for score bounds to prune anything.
TERM_NGRAM_SIZE = 2

# Longer items are split into multiple index entries. Passages are twice this length and use it as
# their stride, so any copy of an entry is fully contained in a passage.
TERMS_PER_ENTRY = 64

# An item's word counts as matched if it is part of an n-gram of this size shared with the document.
OVERLAP_NGRAM_SIZE = 3

POSTINGS_SCHEMA = (
    "array<struct<term: long, entry: long, frequency: long, length: long>>"
)
METRIC_COLUMNS = ["score", "question_overlap", "answer_overlap"]


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for reporting a benchmark item as leaked.

    Attributes:
        min_score: minimum BM25 score for retrieval, as a fraction of the entry's self-match score.
        min_overlap: minimum fraction of words that must match in both the question and the answer.
        min_item_words: minimum item length in words. Shorter items can match by chance.
    """

    min_score: float = 0.3
    min_overlap: float = 0.5
    min_item_words: int = 5


@dataclass(frozen=True)
class BenchmarkIndex:
    """A shard of benchmark items with their word hashes, question lengths and BM25 entries."""

    item_ids: pa.Array
    words: Sequences
    question_words: np.ndarray
    entry_items: np.ndarray
    entries: BlockMaxIndex

    def leaks(self, thresholds: LeakThresholds, texts: list[str]) -> pa.Array:
        """Return the leaked items in each text, with metrics from the best-scoring passage."""
        words, best = split_words(texts), {}
        for text_idx, position, item_idx, score in self._candidates(
            words, thresholds.min_score
        ):
            item_len = len(self.words[item_idx])
            context = words[text_idx][
                max(position - item_len, 0) : position + 2 * TERMS_PER_ENTRY + item_len
            ]
            overlaps = _compute_overlap_ratios(
                self.words[item_idx], self.question_words[item_idx], context
            )
            if (
                min(overlaps) >= thresholds.min_overlap
                and item_len >= thresholds.min_item_words
            ):
                best[text_idx, item_idx] = max(
                    best.get((text_idx, item_idx), ()), (round(score, 6), *overlaps)
                )
        pairs = np.array(sorted(best), np.int64).reshape(-1, 2)
        metrics = np.array([best[pair] for pair in sorted(best)]).reshape(
            -1, len(METRIC_COLUMNS)
        )
        metrics_by_name = dict(zip(METRIC_COLUMNS, metrics.T, strict=True))
        offsets = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        matches = to_struct_array(
            item_id=self.item_ids.take(pairs[:, 1]), **metrics_by_name
        )
        return pa.ListArray.from_arrays(offsets, matches)

    def _candidates(
        self, words: Sequences, min_score: float
    ) -> list[tuple[int, int, int, float]]:
        """Return (text index, position, item index, score) per hit scoring at least `min_score`."""
        terms = _hash_terms(words)
        term_ids = self.entries.term_numbers(terms.values)
        indexed_positions = np.flatnonzero(term_ids >= 0)
        text_indices = np.searchsorted(terms.bounds, indexed_positions, "right") - 1
        passage_offsets = lengths_to_offsets(terms.lengths // TERMS_PER_ENTRY + 1)
        stride_idx = (indexed_positions - terms.bounds[text_indices]) // TERMS_PER_ENTRY
        passages = (
            passage_offsets[text_indices]
            + np.stack([stride_idx, np.maximum(stride_idx - 1, 0)])
        ).ravel()
        hits = self.entries.search(
            passages, np.tile(term_ids[indexed_positions], 2), min_score
        )
        hit_text_indices = (
            np.searchsorted(
                passage_offsets, [passage for passage, _, _ in hits], "right"
            )
            - 1
        )
        return [
            (
                text_idx,
                (passage - passage_offsets[text_idx]) * TERMS_PER_ENTRY,
                self.entry_items[entry],
                score,
            )
            for text_idx, (passage, entry, score) in zip(
                hit_text_indices, hits, strict=True
            )
        ]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_index_chars: int = 4_000_000,
    output: str = "leaks",
) -> DataFrame:
    """Add an array of each document's leaked items, sorted by `item_id`, with score and overlaps.

    `items` must have `item_id`, `question` and `answer` columns. If the question or the answer has
    no words, the last third of the other is treated as the answer. An item has leaked if a passage
    retrieves it and the surrounding words cover at least `thresholds.min_overlap` of both its
    question and its answer. Matching ignores case, punctuation and whitespace. Null or empty texts
    and items shorter than `thresholds.min_item_words` never match. Items are deduplicated.

    If the items exceed `max_index_chars`, the index is split into shards of roughly that size, each
    requiring one pass over the documents. Term statistics are global, so the result is unaffected.
    """
    spark = docs.sparkSession
    item_text = F.concat_ws(" ", "question", "answer")
    with scratch_space(spark) as persist:
        items = persist(
            items.select("item_id", "question", item_text.alias("text")).distinct()
        )
        total_chars = items.agg(F.sum(F.length("text") + 1)).first()[0]
        num_shards = math.ceil((total_chars or 1) / max_index_chars)
        items = items.withColumn(
            "part", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        )
        term_stats = _compute_term_statistics(items, persist)
        id_type = items.schema[0].dataType.simpleString()
        fields = ", ".join(
            [f"item_id: {id_type}", *(f"{name}: double" for name in METRIC_COLUMNS)]
        )
        return_type = f"array<struct<{fields}>>"
        for shard in range(num_shards):
            index = _build_index(items, shard, *term_stats)
            search_udf = make_text_udf(
                spark, BenchmarkIndex.leaks, return_type, index, thresholds
            )
            if shard == 0:
                docs = docs.withColumn(output, search_udf("text"))
            else:
                # Materialize each pass so that executors hold only one index shard in memory.
                merged = F.sort_array(F.concat(F.col(output), search_udf("text")))
                docs = (materialize if shard == num_shards - 1 else persist)(
                    docs
                ).withColumn(output, merged)
    return docs


def drop_contaminated(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return the documents in which `find_leaks` finds no leaks, preserving the input schema."""
    leaks_col = temp_column_name()
    return (
        find_leaks(docs, items, thresholds, output=leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def worst_leak(leaks: Column) -> Column:
    """Return the highest-scoring leak (the first on ties), or null if there are none."""
    return F.get(
        F.filter(leaks, lambda leak: leak["score"] == F.array_max(leaks["score"])), 0
    )


def split_words(texts: list[str]) -> Sequences:
    """Tokenize texts into case-folded alphanumeric words and return their hashes."""
    code_points = characters.code_points(characters.normalize_texts(texts))
    starts, ends = characters.runs(
        characters.classify_code_points(code_points.values) >= DIGIT
    )
    return characters.hash_words(code_points, starts, ends)


def _hash_terms(words: Sequences) -> Sequences:
    padded = np.concatenate([words.values, np.zeros(TERM_NGRAM_SIZE - 1, np.uint64)])
    remaining = np.repeat(words.bounds[1:], words.lengths) - np.arange(
        len(words.values)
    )
    return Sequences(hash_rows(windows(padded, TERM_NGRAM_SIZE)), words.bounds).where(
        remaining >= TERM_NGRAM_SIZE
    )


def _build_postings(words: Sequences) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split items into near-equal-length entries; return the entry-to-item mapping and postings."""
    terms = _hash_terms(
        words.where(np.repeat(words.lengths >= OVERLAP_NGRAM_SIZE, words.lengths))
    )
    entry_counts = -(-terms.lengths // TERMS_PER_ENTRY)
    item_idx = terms.owners()
    position = np.arange(len(item_idx)) - terms.bounds[item_idx]
    entry_ids = (
        lengths_to_offsets(entry_counts)[item_idx]
        + position * entry_counts[item_idx] // terms.lengths[item_idx]
    )
    occurrences = np.column_stack([entry_ids, terms.values.view(np.int64)])
    unique_pairs, frequency = np.unique(occurrences, axis=0, return_counts=True)
    entry, term = unique_pairs.T
    length = np.bincount(entry_ids)[entry]
    postings = {"term": term, "entry": entry, "frequency": frequency, "length": length}
    return np.repeat(np.arange(len(words)), entry_counts), postings


def _postings_by_item(texts: list[str]) -> pa.Array:
    entry_items, postings = _build_postings(split_words(texts))
    offsets = np.searchsorted(entry_items[postings["entry"]], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), to_struct_array(**postings)
    )


def _compute_term_statistics(
    items: DataFrame, persist: PersistFn
) -> tuple[DataFrame, int, float]:
    """Compute the global BM25 statistics.

    Returns each shard's terms with their global document frequency (`holders`), the number of
    entries, and the mean entry length.
    """
    postings_udf = make_text_udf(items.sparkSession, _postings_by_item, POSTINGS_SCHEMA)
    item_postings = persist(
        items.select("part", postings_udf("text").alias("postings"))
    )
    num_entries, num_terms = item_postings.selectExpr(
        "sum(size(array_distinct(postings.entry)))",
        "sum(aggregate(postings.frequency, 0L, (total, n) -> total + n))",
    ).first()
    shard_terms = item_postings.select("part", F.explode("postings.term").alias("term"))
    shard_counts = persist(shard_terms.groupBy("part", "term").count())
    global_counts = persist(
        shard_counts.groupBy("term").agg(F.sum("count").alias("holders"))
    )
    doc_freqs = lookup_join(
        shard_counts, global_counts, ["term"], "part", otherwise=sparse_salted_join
    )
    return doc_freqs, num_entries or 0, num_terms / num_entries if num_entries else 1.0


def _build_index(
    items: DataFrame,
    shard: int,
    doc_freqs: DataFrame,
    num_entries: int,
    mean_length: float,
) -> BenchmarkIndex:
    """Build one index shard, normalizing weights so that each entry's self-match score is 1."""
    in_shard = F.col("part") == shard
    item_table = items.where(in_shard).orderBy("item_id", "text", "question").toArrow()
    term_table = (
        doc_freqs.where(in_shard).select("term", "holders").toArrow().sort_by("term")
    )
    words = split_words(item_table["text"].to_pylist())
    question_len = split_words(item_table["question"].fill_null("").to_pylist()).lengths
    question_words = np.where(
        (question_len > 0) & (question_len < words.lengths),
        question_len,
        words.lengths * 2 // 3,
    )
    entry_items, postings = _build_postings(words)
    term, entry = postings["term"], postings["entry"]
    doc_freq = term_table["holders"].to_numpy()[
        np.searchsorted(term_table["term"].to_numpy(), term)
    ]
    weights = bm25_weights(
        postings["frequency"], postings["length"] / mean_length, doc_freq, num_entries
    )
    normalized_weights = weights / np.bincount(entry, weights)[entry]
    index = BlockMaxIndex.build(term.astype(np.uint64), entry, normalized_weights)
    return BenchmarkIndex(
        item_table["item_id"].combine_chunks(),
        words,
        question_words,
        entry_items,
        index,
    )


def _compute_overlap_ratios(
    item_words: np.ndarray, question_len: int, context: np.ndarray
) -> tuple[float, float]:
    """Return the fractions of question and answer words covered by n-grams found in `context`."""
    context_ngrams = set(hash_rows(windows(context, OVERLAP_NGRAM_SIZE)).tolist())
    is_shared = [
        ngram in context_ngrams
        for ngram in hash_rows(windows(item_words, OVERLAP_NGRAM_SIZE)).tolist()
    ]
    is_covered = np.convolve(is_shared, np.ones(OVERLAP_NGRAM_SIZE)) > 0
    return float(is_covered[:question_len].mean()), float(
        is_covered[question_len:].mean()
    )
