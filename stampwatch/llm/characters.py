"""Vectorized helpers that encode text batches as code point arrays and 64-bit word hashes."""

import sys
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. Classes >= DIGIT are word characters, and classes >= LETTER are letters.
SPACE, SYMBOL, DIGIT, MARK, LETTER, CAPITAL = KINDS = range(6)

# Unicode has no letters, digits or spaces beyond its first four planes.
CLASSIFIED_POINTS = 0x40000

HASH_BASE = 0x9E3779B97F4A7C15
WORDS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class Sequences:
    """A ragged array of per-text values, where text i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> "Sequences":
        indices = np.flatnonzero(mask)
        return Sequences(self.values[indices], np.searchsorted(indices, self.bounds))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def code_points(texts: list[str]) -> Sequences:
    """Encode texts as code points, appending a newline to each so that no word spans two texts."""
    chars = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return Sequences(chars, lengths_to_offsets([len(text) + 1 for text in texts]))


def normalize_texts(texts: list[str]) -> list[str]:
    """Apply NFKC normalization and case folding to each text."""
    return [unicodedata.normalize("NFKC", text).casefold() for text in texts]


def classify_code_points(chars: np.ndarray) -> np.ndarray:
    return _build_char_class_table().take(chars)


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {"L": LETTER, "M": MARK, "N": DIGIT}

    def classify_char(char: str) -> int:
        category = unicodedata.category(char)
        if char.isspace():
            return SPACE
        return (
            CAPITAL if category == "Lu" else class_by_category.get(category[0], SYMBOL)
        )

    table = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    table[:CLASSIFIED_POINTS] = [
        classify_char(chr(code_point)) for code_point in range(CLASSIFIED_POINTS)
    ]
    return table


def runs(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of the same class, excluding class zero."""
    zero = np.zeros(1, classes.dtype)
    padded = np.concatenate([zero, classes, zero])
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def hash_words(chars: Sequences, starts: np.ndarray, ends: np.ndarray) -> Sequences:
    """Compute a polynomial hash of the code points in each [start, end) span."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), WORDS_AT_ONCE):
        batch = slice(batch_start, batch_start + WORDS_AT_ONCE)
        word_starts = starts[batch] - starts[batch_start]
        word_ends = ends[batch] - starts[batch_start]
        size = int(word_ends[-1])
        powers = np.cumprod(np.full(size, HASH_BASE, np.uint64))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            chars.values[starts[batch_start] :][:size] * powers, out=prefix_sums[1:]
        )
        # Multiply by the modular inverse of the word's first power to make its hash position-independent.
        inverse_powers = powers[size - 1 - word_starts] * np.uint64(
            pow(HASH_BASE, -size, 1 << 64)
        )
        hashes[batch] = mix_hashes(
            (prefix_sums[word_ends] - prefix_sums[word_starts]) * inverse_powers
        )
    return Sequences(hashes, np.searchsorted(starts, chars.bounds))


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of an unsigned integer matrix."""
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes *= np.uint64(HASH_BASE)
        hashes += column
    return hashes


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Return a zero-copy view with one row per sliding window of `size` values."""
    if len(values) < size:
        return np.empty((0, size), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, size)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def find_hash_indices(known_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in `known_hashes`, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(hashes), pa.array(known_hashes)).fill_null(-1).to_numpy()
    )
