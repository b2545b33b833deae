"""Running NumPy code over columns of text on the executors, in slices of bounded size."""

import io
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stampwatch.functions import ColumnOrName
from stampwatch.state.folders import new_work_folder

SLICE_BYTES = 1 << 21

# What a row counts for beside its text, so that a slice of very short texts is bounded too.
ROW_OVERHEAD_BYTES = 32

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Let the executors import this library, whether or not it is installed on them."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    with _ship_lock:
        # A library that is not a folder came as an archive, which Spark has sent out already.
        if context in _shipped_contexts or not package.is_dir():
            return
        content = io.BytesIO()
        with ZipFile(content, "w", strict_timestamps=False) as archive:
            for module in sorted(package.rglob("*.py")):
                archive.write(module, module.relative_to(package.parent))
        folder = new_work_folder(spark, "library")
        name = f"{folder.name}.zip"
        folder.publish(name, content.getvalue())
        context.addPyFile((folder / name).path)
        _shipped_contexts.add(context)


def iter_text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, about `SLICE_BYTES` at a time. Nulls are empty; no text is cut."""
    raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(raw).to_numpy() + ROW_OVERHEAD_BYTES)
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for first, last in pairwise([0, *cuts.tolist(), len(raw)]):
        yield [text.decode(errors="replace") for text in raw[first:last].to_pylist()]


def make_text_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], returns: str, *models: object
) -> Callable[[ColumnOrName], Column]:
    """A column function that calls `compute(*models, texts)` on slices of a text column.

    The models are broadcast, so the caller has to bound their size.
    """
    ship_library(spark)
    shared = spark.sparkContext.broadcast(models)
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def over_slices(texts: pa.Array) -> pa.Array:
        parts = [
            compute(*shared.value, part).cast(arrow_type)
            for part in iter_text_slices(texts)
        ]
        return pa.concat_arrays(parts)

    over_slices.__name__ = compute.__name__
    return F.arrow_udf(over_slices, result_type)


def to_struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One list per row of the matrix."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """The reverse of `list_array`."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def temp_column_name() -> str:
    """A name for a working column that no input column has."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """The rows with each field of the struct as a column, in place of any of the same name."""
    name = temp_column_name()
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)
