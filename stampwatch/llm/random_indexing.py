"""Random indexing word vectors, pooled into one feature vector per document.

Every word has a fixed, sparse, random *index vector*. Its *word vector* is the sum of the index
vectors of its context words, so words in similar contexts get similar vectors. See Sahlgren, "An
introduction to random indexing", 2005.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.llm import characters
from stampwatch.llm.characters import DIGIT, KINDS, Sequences
from stampwatch.llm.tasks import (
    to_list_array,
    ship_library,
    iter_text_slices,
    to_matrix,
)

# The non-zero values of an index vector, and the word offsets that form the context window.
SIGNS = (1, -1, 1, -1)
NEIGHBOURS = (-2, -1, 1, 2)

# Out-of-vocabulary words share one vector per shape: first and last character class, and length.
SHAPE_LENGTHS = 12
SHAPES = len(KINDS) ** 2 * SHAPE_LENGTHS

MIN_DOCUMENTS = 5
WORDS_AT_ONCE = 4096


@dataclass(frozen=True)
class WordVectors:
    """Embedding table of unit or zero vectors: one per shape, then one per `vocabulary` hash."""

    vocabulary: np.ndarray
    vectors: np.ndarray

    @property
    def pooled_size(self) -> int:
        return 2 * self.vectors.shape[1] + 4

    def pool(self, texts: list[str]) -> np.ndarray:
        """Return one feature row per text, all zeros for a text with no words.

        A row holds the mean and standard deviation of the word vectors, and the mean dot product
        of adjacent vectors. Three more features measure repetition: the fraction of words equal to
        the next, and log1p of the per-word squared norm of the summed index vectors, for unigrams
        and for bigrams.
        """
        words, shapes = split_words(texts)
        rows = Sequences(_rows(self.vocabulary, words.values, shapes), words.bounds)
        size = self.vectors.shape[1]
        sums, squared_sums = np.zeros((2, len(texts), size))
        dot_products = np.zeros(len(texts))
        for text_idx in range(len(texts)):
            text_rows = rows[text_idx]
            for start in range(0, len(text_rows), WORDS_AT_ONCE):
                vectors = self.vectors.take(
                    text_rows[start : start + WORDS_AT_ONCE + 1], axis=0
                )
                dot_products[text_idx] += np.einsum(
                    "ij,ij->", vectors[1:], vectors[:-1]
                )
                vectors = vectors[:WORDS_AT_ONCE]
                sums[text_idx] += np.einsum("ij->j", vectors)
                squared_sums[text_idx] += np.einsum("ij,ij->j", vectors, vectors)
        counts = np.maximum(words.lengths, 1)
        means = sums / counts[:, None]
        stddevs = np.sqrt(np.maximum(squared_sums / counts[:, None] - means**2, 0))

        text_ids = words.owners()
        bigrams = characters.mix_hashes(
            characters.hash_rows(characters.windows(words.values, 2))
        )
        same_text = text_ids[1:] == text_ids[:-1]
        repetition = [
            np.log1p(
                (_sum_index_vectors(hashes, ids, len(texts), size) ** 2).sum(axis=1)
                / counts
            )
            for hashes, ids in [
                (words.values, text_ids),
                (bigrams[same_text], text_ids[1:][same_text]),
            ]
        ]
        is_repeat = same_text & (words.values[1:] == words.values[:-1])
        repeat_counts = np.bincount(text_ids[1:][is_repeat], minlength=len(texts))
        return np.column_stack(
            [means, stddevs, dot_products / counts, repeat_counts / counts, *repetition]
        )


def split_words(texts: list[str]) -> tuple[Sequences, np.ndarray]:
    """Tokenize texts into alphanumeric runs and symbol runs, and return their hashes and shapes."""
    code_points = characters.code_points(texts)
    char_classes = characters.classify_code_points(code_points.values)
    starts, ends = characters.runs(np.minimum(char_classes, DIGIT))
    boundary_classes = (
        char_classes[starts].astype(np.int64) * len(KINDS) + char_classes[ends - 1]
    )
    shapes = (
        boundary_classes * SHAPE_LENGTHS + np.minimum(ends - starts, SHAPE_LENGTHS) - 1
    )
    return characters.hash_words(code_points, starts, ends), shapes


def fit_word_vectors(
    docs: DataFrame, size: int = 64, max_words: int = 8192
) -> WordVectors:
    """Fit vectors for the top `max_words` words by document frequency, in two passes over `text`.

    Every token contributes; out-of-vocabulary words update the vector of their shape. Counts and
    contexts are aggregated map-side, so no text is shuffled and frequent words cause no hot keys.
    """
    ship_library(docs.sparkSession)
    texts = docs.select("text")
    top_words = (
        texts.mapInArrow(_count_document_frequencies, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= MIN_DOCUMENTS)
        .orderBy(F.desc("n"), "word")
        .limit(max_words)
    )
    vocabulary = top_words.toArrow()["word"].to_numpy().view(np.uint64)
    context_sums = (
        texts.mapInArrow(
            lambda batches: _sum_context_vectors(batches, vocabulary, size),
            "row long, sums array<long>",
        )
        .groupBy("row")
        .agg(F.array([F.expr(f"sum(sums[{i}])") for i in range(size)]).alias("sums"))
        .toArrow()
    )
    vectors = np.zeros((SHAPES + len(vocabulary), size))
    vectors[context_sums["row"].to_numpy()] = to_matrix(context_sums["sums"], size)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return WordVectors(vocabulary, vectors.astype(np.float32))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            words, _ = split_words(texts)
            encoded = pa.array(words.values.view(np.int64)).dictionary_encode()
            unique_words = encoded.dictionary
            text_word_keys = np.sort(
                words.owners() * len(unique_words) + encoded.indices.to_numpy()
            )
            unique_keys = text_word_keys[np.diff(text_word_keys, prepend=-1) > 0]
            yield pa.record_batch(
                {
                    "word": unique_words,
                    "n": np.bincount(unique_keys % len(unique_words)),
                }
            )


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    """Sum context vectors over one partition, using a different index vector for each offset."""
    row_hashes = np.concatenate(
        [characters.mix_hashes(np.arange(SHAPES, dtype=np.uint64)), vocabulary]
    )
    salted = (
        characters.mix_hashes(row_hashes + np.uint64(salt))
        for salt in range(len(NEIGHBOURS))
    )
    positions_by_offset = [
        _index_vector_positions(hashes, size).astype(np.intp, order="C")
        for hashes in salted
    ]
    sums = np.zeros((len(row_hashes), size), np.int64)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            words, shapes = split_words(texts)
            rows = _rows(vocabulary, words.values, shapes)
            text_ids = words.owners()
            for offset, index_vectors in zip(
                NEIGHBOURS, positions_by_offset, strict=True
            ):
                distance = abs(offset)
                same_text = text_ids[:-distance] == text_ids[distance:]
                left = rows[:-distance][same_text]
                right = rows[distance:][same_text]
                target_rows, context_rows = (
                    (left, right) if offset > 0 else (right, left)
                )
                row_starts = target_rows * size
                for sign, positions in zip(SIGNS, index_vectors, strict=True):
                    np.add.at(sums.ravel(), row_starts + positions[context_rows], sign)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"row": nonzero_rows, "sums": to_list_array(sums[nonzero_rows])}
    )


def _rows(vocabulary: np.ndarray, hashes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    vocab_indices = characters.find_hash_indices(vocabulary, hashes)
    return np.where(vocab_indices < 0, shapes, vocab_indices + SHAPES)


def _index_vector_positions(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the position of each of `SIGNS` in each index vector, using 16 hash bits per sign."""
    return (hashes.view(np.uint16).reshape(-1, len(SIGNS)) % np.uint16(size)).T


def _sum_index_vectors(
    hashes: np.ndarray, rows: np.ndarray, num_rows: int, size: int
) -> np.ndarray:
    """Sum the index vectors of `hashes`, grouped by the output row given in `rows`."""
    sums = np.zeros(num_rows * size, np.int64)
    row_starts = rows * size
    for sign, positions in zip(
        SIGNS, _index_vector_positions(hashes, size), strict=True
    ):
        sums += sign * np.bincount(row_starts + positions, minlength=len(sums))
    return sums.reshape(num_rows, size)
