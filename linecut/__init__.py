"""linecut: fixed-width customer files as Spark DataFrames.

One declared record layout drives reading (a projection of built-in column
expressions), writing, schema, generation and loading. The jobs in
``linecut.plans`` and ``linecut.streaming`` compose these pieces into the
reports and loads a data team runs on delivered customer files.
"""

from linecut.layout import COMPACT, PRESETS, STANDARD, Field, Layout, layout_from_table

__all__ = ["COMPACT", "PRESETS", "STANDARD", "Field", "Layout", "layout_from_table"]
