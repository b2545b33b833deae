"""Text statistics computed as a single expression of built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampwatch.llm.expressions import let, shingles

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5


def text_statistics(text: Column) -> Column:
    """Return a struct of long counts, all zero for null text. Words are split on ASCII whitespace.

    - `n_words`, `n_distinct_words`: total and distinct words;
    - `word_chars`: code points in words;
    - `n_symbols`, `n_capitals`: characters matching `SYMBOL_PATTERN`, and uppercase letters;
    - `n_lines`, `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line;
    - `n_repeat_words`: words covered by any five-word window that occurs more than once.
    """

    def build_stats(text: Column, words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(
                shingles(words, WINDOW_WORDS), _count_words_in_repeats
            ),
        }
        return F.struct(
            [count.cast("long").alias(name) for name, count in stats.items()]
        )

    def split_and_count(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let(
            words,
            lambda words: let(lines, lambda lines: build_stats(text, words, lines)),
        )

    return let(F.coalesce(text, F.lit("")), split_and_count)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate windows adjacent, so the cost is O(n log n) rather than O(n^2).
    """

    def to_sort_key(window: Column, start: Column) -> Column:
        return F.struct(
            F.hash(window).alias("hash"), window.alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            before, after = (
                F.get(sorted_windows, i + offset)["words"] for offset in (-1, 1)
            )
            return window["words"].eqNullSafe(before) | window["words"].eqNullSafe(
                after
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(WINDOW_WORDS))
        )

    starts = let(F.sort_array(F.transform(windows, to_sort_key)), find_duplicate_starts)
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(has_duplicates, let(starts, count_covered_words)).otherwise(0)
