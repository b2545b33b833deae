"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011.
"""

from dataclasses import dataclass

import numpy as np

from stampwatch.llm.characters import find_hash_indices

K1 = 1.2
B = 0.75
BLOCK_SIZE = 32

# A posting key is `term_id << ENTRY_BITS | entry_id`. Each list ends with the sentinel END_ENTRY_ID.
ENTRY_BITS = 32
END_ENTRY_ID = (1 << ENTRY_BITS) - 1

# Upper bounds and scores are summed in different orders, so allow for floating-point error
# to avoid pruning a valid match.
SCORE_TOLERANCE = 1e-7


def bm25_weights(
    term_freq: np.ndarray,
    relative_length: np.ndarray,
    doc_freq: np.ndarray,
    num_entries: int,
) -> np.ndarray:
    """Compute BM25 weights for terms that occur in `doc_freq` out of `num_entries` entries."""
    idf = np.log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    return idf * term_freq * (K1 + 1) / (term_freq + K1 * (1 - B + B * relative_length))


@dataclass(frozen=True)
class BlockMaxIndex:
    """Concatenated posting lists, with the maximum weight per list and per block."""

    terms: np.ndarray
    list_starts: np.ndarray
    list_max: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    block_last_keys: np.ndarray
    block_max: np.ndarray

    @classmethod
    def build(
        cls,
        term_hashes: np.ndarray,
        entry_ids: np.ndarray,
        weights: np.ndarray,
        block_size: int = BLOCK_SIZE,
    ) -> "BlockMaxIndex":
        """Build the index from distinct (term hash, entry id, weight) postings."""
        vocabulary, term_ids = np.unique(term_hashes, return_inverse=True)
        list_prefixes = np.arange(len(vocabulary)) << ENTRY_BITS
        keys = np.concatenate(
            [term_ids << ENTRY_BITS | entry_ids, list_prefixes | END_ENTRY_ID]
        )
        order = np.argsort(keys)
        keys = keys[order]
        weights = np.concatenate([weights, np.zeros(len(list_prefixes))])[order]
        list_starts = np.searchsorted(keys, list_prefixes)
        block_starts = np.flatnonzero(
            (np.arange(len(keys)) - list_starts[keys >> ENTRY_BITS]) % block_size == 0
        )
        segment_max = np.maximum.reduceat
        list_max = segment_max(weights, list_starts)
        block_max = segment_max(weights, block_starts)
        return cls(
            vocabulary,
            list_starts,
            list_max,
            keys,
            weights,
            segment_max(keys, block_starts),
            block_max,
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id (posting list index) for each hash, or -1 if it is not indexed."""
        return find_hash_indices(self.terms, hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query id, entry id, score) with a score of at least `threshold`.

        `query_ids` and `term_ids` are parallel arrays. WAND steps are vectorized across queries:
        each query has one cursor per term, and all cursors are stored in a single array.
        """
        pairs = np.sort(query_ids.astype(np.int64) << ENTRY_BITS | term_ids)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        query_ids = pairs >> ENTRY_BITS
        cursors = self.list_starts[pairs & END_ENTRY_ID]
        matches = []
        while True:
            query_ids, cursors, pivots = self._pivots(query_ids, cursors, threshold)
            if not len(query_ids):
                return matches
            group_starts, group_ids = _find_runs(query_ids)
            entry_ids = self.keys[cursors] & END_ENTRY_ID
            list_prefixes = self.keys[cursors] & ~END_ENTRY_ID
            at_or_before_pivot = entry_ids <= pivots
            pivot_keys = list_prefixes | pivots

            # Block maxima give an upper bound on the pivot's score without reading any postings.
            blocks = np.searchsorted(self.block_last_keys, pivot_keys)
            upper_bounds = np.add.reduceat(
                self.block_max[blocks] * at_or_before_pivot, group_starts
            )
            is_candidate = (upper_bounds >= threshold - SCORE_TOLERANCE)[group_ids]

            to_score = np.flatnonzero(is_candidate & at_or_before_pivot)
            postings = np.searchsorted(self.keys, pivot_keys[to_score])
            weights = self.weights[postings] * (
                self.keys[postings] == pivot_keys[to_score]
            )
            scores = np.bincount(group_ids[to_score], weights, len(group_starts))
            hits = group_starts[scores >= threshold]
            columns = query_ids[hits], pivots[hits], scores[group_ids[hits]]
            matches.extend(zip(*(column.tolist() for column in columns), strict=True))

            # If the bound is below the threshold, nothing can match before the nearest block
            # boundary or the next cursor, so skip ahead to whichever comes first.
            skip_limits = np.where(
                at_or_before_pivot,
                (self.block_last_keys[blocks] & END_ENTRY_ID) + 1,
                entry_ids,
            )
            targets = np.where(
                is_candidate,
                pivots + 1,
                np.minimum.reduceat(skip_limits, group_starts)[group_ids],
            )
            next_cursors = np.searchsorted(
                self.keys, list_prefixes | np.minimum(targets, END_ENTRY_ID)
            )
            cursors = np.maximum(cursors, next_cursors)

    def _pivots(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort each query's cursors and find the first entry whose upper bound reaches `threshold`.

        That entry is the pivot. Queries without a pivot and exhausted cursors are dropped.
        """
        order = np.argsort(query_ids << ENTRY_BITS | self.keys[cursors] & END_ENTRY_ID)
        query_ids = query_ids[order]
        cursors = cursors[order]
        group_starts, group_ids = _find_runs(query_ids)
        entry_ids = self.keys[cursors] & END_ENTRY_ID
        max_weights = self.list_max[self.keys[cursors] >> ENTRY_BITS]
        cumulative = np.cumsum(max_weights)
        can_match = (
            cumulative - (cumulative - max_weights)[group_starts][group_ids]
            >= threshold - SCORE_TOLERANCE
        )
        pivots = np.minimum.reduceat(
            np.where(can_match, entry_ids, END_ENTRY_ID), group_starts
        )[group_ids]
        is_active = (pivots < END_ENTRY_ID) & (entry_ids < END_ENTRY_ID)
        return query_ids[is_active], cursors[is_active], pivots[is_active]


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each run of equal values, and each value's run index."""
    is_run_start = np.diff(sorted_values, prepend=-1) != 0
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1
