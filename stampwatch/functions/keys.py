"""Column expressions for string keys, deterministic ids and row hashes."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampwatch.functions import ColumnOrName, as_column


def _cast_to_strings(columns: Sequence[ColumnOrName]) -> list[Column]:
    return [as_column(column).cast("string") for column in columns]


def all_not_null(columns: Sequence[ColumnOrName]) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def key_string(*columns: ColumnOrName) -> Column:
    """Serialize a row's key to a string, or return null if any key column is null.

    Composite keys are encoded as JSON arrays to avoid delimiter collisions.
    """
    key_parts = _cast_to_strings(columns)
    if len(key_parts) == 1:
        return key_parts[0]
    return F.when(all_not_null(columns), F.to_json(F.array(*key_parts)))


def stable_id(*columns: ColumnOrName) -> Column:
    """Derive a deterministic 128-bit id from the values, so task retries produce the same ids."""
    return F.substring(
        F.sha2(F.to_json(F.array(*_cast_to_strings(columns))), 256), 1, 32
    )


def row_hash(columns: Sequence[ColumnOrName], seed: int = 0) -> Column:
    """Compute a 64-bit row hash that, unlike `xxhash64`, distinguishes (x, null) from (null, x)."""
    values = [as_column(column) for column in columns]
    return F.xxhash64(F.lit(seed), *[value.isNull() for value in values], *values)
