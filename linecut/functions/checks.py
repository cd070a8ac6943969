"""Column expressions that judge lines and values.

A line fits a layout when it is not blank, is long enough, has a space at every
separator position and its id field holds only digits. The checks are ordered;
the first failing one names the reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linecut.functions.text import digits_only, is_blank, slice_chars, strip_ws
from linecut.layout import STANDARD, Layout

# Reasons a line does not fit, in the order they are tested.
REASONS = ("blank", "short", "separator", "id")


def separator_pattern(positions: list[int]) -> str:
    """A regular expression matching lines with U+0020 at every listed position.

    ``(?s)`` lets ``.`` match line terminators too, and Java's ``.`` matches one
    code point, so positions count code points as ``substring`` does.
    """
    parts, prev = [], -1
    for p in sorted(positions):
        parts.append(f".{{{p - prev - 1}}} ")
        prev = p
    return "(?s)^" + "".join(parts)


def separators_ok(line: Column, positions: list[int]) -> Column:
    """True when every listed 0-based position holds U+0020 (one regex test per line)."""
    if not positions:
        return F.lit(True)
    return line.rlike(separator_pattern(positions))


def shape_ok(line: Column, layout: Layout, min_chars: int) -> Column:
    """Long enough and spaces at the layout's separator positions."""
    return (F.char_length(line) >= min_chars) & separators_ok(line, layout.separator_positions)


def misfit_reason(line: Column, layout: Layout = STANDARD, min_chars: int | None = None) -> Column:
    """The first reason a cleaned line does not fit the layout, or NULL when it fits.

    ``min_chars`` defaults to the characters needed to cover every read range;
    the id must be 1 to (written id width) ASCII digits after stripping.
    """
    need = layout.read_extent if min_chars is None else min_chars
    id_field = layout.fields[0]
    id_value = strip_ws(slice_chars(line, id_field.start, id_field.read_end))
    return (
        F.when(is_blank(line), F.lit("blank"))
        .when(F.char_length(line) < need, F.lit("short"))
        .when(~separators_ok(line, layout.separator_positions), F.lit("separator"))
        .when(~digits_only(id_value, 1, id_field.width), F.lit("id"))
    )


def zip_class(z: Column) -> Column:
    """Class of a stripped ZIP as written: the first of blank, five_digits,
    zip_plus4, short_digits, signed, other that applies."""
    return (
        F.when(z == F.lit(""), F.lit("blank"))
        .when(z.rlike("^[0-9]{5}$"), F.lit("five_digits"))
        .when(z.rlike("^[0-9]{5}-[0-9]{4}$"), F.lit("zip_plus4"))
        .when(z.rlike("^[0-9]{1,4}$"), F.lit("short_digits"))
        .when(z.rlike("^[+-][0-9]+$"), F.lit("signed"))
        .otherwise(F.lit("other"))
    )
