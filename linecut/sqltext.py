"""DuckDB expressions that state the parsing rules independently of Spark.

Each query carries an independent SQL statement of its result, written for
DuckDB over views named like the tables, so that tests can compare the Spark
job with a second, separately written answer. These helpers spell out the shared rules
(line cleaning, Unicode strip, slicing, zero-fill) once.
"""

from __future__ import annotations

from linecut.functions.text import UNICODE_WHITESPACE
from linecut.layout import STANDARD, Layout

WS = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def clean(expr: str) -> str:
    no_cr = f"(CASE WHEN suffix({expr}, chr(13)) THEN substr({expr}, 1, length({expr}) - 1) ELSE {expr} END)"
    return f"(CASE WHEN prefix({no_cr}, chr(65279)) THEN substr({no_cr}, 2) ELSE {no_cr} END)"


def cut(expr: str, start: int, end: int) -> str:
    return f"substr({expr}, {start + 1}, {end - start})"


def zfill(expr: str, width: int) -> str:
    return (
        f"(CASE WHEN length({expr}) >= {width} THEN {expr} "
        f"WHEN prefix({expr}, '+') OR prefix({expr}, '-') "
        f"THEN substr({expr}, 1, 1) || lpad(substr({expr}, 2), {width - 1}, '0') "
        f"ELSE lpad({expr}, {width}, '0') END)"
    )


def fields(line: str, layout: Layout = STANDARD, fill: bool = True) -> str:
    out = []
    for f in layout.fields:
        value = strip(cut(line, f.start, f.read_end))
        if fill and f.fill_to:
            value = zfill(value, f.fill_to)
        out.append(f"{value} AS {f.name}")
    return ", ".join(out)


def parsed(table: str = "feed_lines", layout: Layout = STANDARD, fill: bool = True) -> str:
    """A subquery of every line of ``table`` with its parsed fields."""
    return (
        f"(SELECT file_name, line_no, received_at, value, {fields('line', layout, fill)} "
        f"FROM (SELECT *, {clean('value')} AS line FROM {table}))"
    )


def blank(expr: str) -> str:
    return f"({strip(expr)} = '')"


def misfit(line: str, layout: Layout = STANDARD, min_chars: int | None = None) -> str:
    need = layout.read_extent if min_chars is None else min_chars
    seps = " OR ".join(f"substr({line}, {p + 1}, 1) <> ' '" for p in layout.separator_positions)
    idf = layout.fields[0]
    idv = strip(cut(line, idf.start, idf.read_end))
    return (
        f"(CASE WHEN {blank(line)} THEN 'blank' WHEN length({line}) < {need} THEN 'short' "
        f"WHEN {seps} THEN 'separator' "
        f"WHEN NOT regexp_full_match({idv}, '[0-9]{{1,{idf.width}}}') THEN 'id' END)"
    )
