"""Formatting helpers for the one-line summaries in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampwatch.functions import ColumnOrName, as_column
from stampwatch.functions.times import format_time_of_day

# Field widths and the error message truncation limit for summary lines.
TABLE_NAME_WIDTH = 16
TASK_KIND_WIDTH = 22
MAX_ERROR_CHARS = 80


def pad_right(text: ColumnOrName, width: int) -> Column:
    """Right-pad the text with spaces to `width`. Longer text is not truncated."""
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def shown(value: ColumnOrName) -> Column:
    """Cast the value to a string, rendering null as "null"."""
    return F.coalesce(as_column(value).cast("string"), F.lit("null"))


def format_key_values(**columns: ColumnOrName) -> Column:
    """Format the columns as space-separated `key=value` pairs."""
    pairs = [F.concat(F.lit(f"{key}="), shown(value)) for key, value in columns.items()]
    return F.concat_ws(" ", *pairs)


def format_run_summary() -> Column:
    """Format a run log row as one line, including any error. `MW` flags a possible missed window."""
    error_text = F.concat(F.lit("ERR:"), F.substring("error_msg", 1, MAX_ERROR_CHARS))
    return F.concat_ws(
        " ",
        format_time_of_day("started_at"),
        pad_right("target_table", TABLE_NAME_WIDTH),
        pad_right("task_kind", TASK_KIND_WIDTH),
        "status",
        format_key_values(rows="rows_inserted_to_changelog"),
        F.when(F.col("possible_missed_window"), "MW"),
        F.when(F.col("error_msg") != "", error_text),
    )
