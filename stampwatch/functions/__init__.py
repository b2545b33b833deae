"""Column expressions for timestamps, keys and text. All of them run natively in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def named_column(name: str) -> Column:
    """Reference a top-level column by its exact name, quoted to allow dots and spaces."""
    return F.col("`" + name.replace("`", "``") + "`")
