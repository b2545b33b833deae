"""Native Spark SQL expressions for arrays of words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression at every reference, which inside `transform` means per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def shingles(words: Column, size: int) -> Column:
    """Return all space-joined word n-grams of length `size`. Bind `words` with `let` first."""
    start_words = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(
        start_words,
        lambda word, idx: F.concat_ws(
            " ", word, *(words[idx + i] for i in range(1, size))
        ),
    )
