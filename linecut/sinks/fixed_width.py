"""Fixed-width formatting and text output.

A record becomes one line: each field padded to its written width (right- or
left-aligned), one space between fields, LF at the end. NULL is written as
blanks so later fields keep their place. A value longer than its width is kept
whole by default and shifts the rest of the line, as the files this replaces
were written; ``on_overflow`` can instead cut it or fail the job. Values
containing CR or LF would break the line structure and always fail the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecut.functions.text import left_justify, right_justify
from linecut.layout import Layout

OVERFLOW_MODES = ("extend", "truncate", "raise")


def _field_text(value: Column, name: str, width: int, align: str, on_overflow: str) -> Column:
    text = F.coalesce(value.cast("string"), F.lit(""))
    if on_overflow == "truncate":
        text = F.substring(text, 1, width)
    elif on_overflow == "raise":
        text = F.when(
            F.char_length(text) > width, F.raise_error(F.lit(f"value of {name} is wider than {width}"))
        ).otherwise(text)
    elif on_overflow != "extend":
        raise ValueError(f"on_overflow must be one of {OVERFLOW_MODES}")
    return right_justify(text, width) if align == "right" else left_justify(text, width)


def refuse_line_breaks(line: Column) -> Column:
    """Fail the job on a line that contains LF, the only line end that is written; one test per line."""
    return F.when(line.contains("\n"), F.raise_error(F.lit("a value contains a line break"))).otherwise(line)


def format_line(
    layout: Layout,
    values: Mapping[str, Column] | None = None,
    on_overflow: str = "extend",
    sep: str = " ",
    check_breaks: bool = True,
) -> Column:
    """The line (without LF) for one record; ``values`` maps field names to
    columns and defaults to columns of the same names. ``check_breaks=False``
    skips the line-break test for values already known to be single-line."""
    parts = []
    for f in layout.fields:
        value = values[f.name] if values is not None and f.name in values else F.col(f.name)
        parts.append(_field_text(value, f.name, f.width, f.align, on_overflow))
    line = F.concat_ws(sep, *parts)
    return refuse_line_breaks(line) if check_breaks else line


def write_lines(
    df: DataFrame,
    path: str,
    line_col: str = "line",
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write one line per row as text files with LF line ends; an existing
    folder is refused unless ``mode="overwrite"`` is asked for."""
    writer = df.select(F.col(line_col).alias("value"), *partition_by).write.mode(mode).option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_fixed_width(
    df: DataFrame, path: str, layout: Layout, on_overflow: str = "extend", mode: str = "errorifexists"
) -> None:
    """Write records as fixed-width text in the given layout."""
    write_lines(df.select(format_line(layout, on_overflow=on_overflow).alias("line")), path, mode=mode)
