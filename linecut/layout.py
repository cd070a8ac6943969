"""Record layouts: one declaration drives the reader, the writer and the schema.

A layout is an ordered list of fields. Each field has a 0-based start, a
written width, a read width (the characters taken from ``start`` on read, which
may include the separating space) and an alignment. The standard and compact
customer layouts are presets; any other layout can be declared or loaded from
a layout table with the columns of ``layout_fields``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType



@dataclass(frozen=True)
class Field:
    name: str
    start: int
    width: int
    read_width: int
    align: str = "left"
    fill_to: int | None = None

    @property
    def read_end(self) -> int:
        return self.start + self.read_width


@dataclass(frozen=True)
class Layout:
    name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def schema(self) -> StructType:
        """Declared schema: one nullable string per field, in layout order."""
        return StructType([StructField(f.name, StringType(), True) for f in self.fields])

    @property
    def separator_positions(self) -> list[int]:
        """0-based positions of the single space written before each later field."""
        return [f.start - 1 for f in self.fields[1:]]

    @property
    def read_extent(self) -> int:
        """Characters a line needs to cover every field's read range."""
        return max(f.read_end for f in self.fields)

    @property
    def written_chars(self) -> int:
        """Characters of a line whose values all fit: widths plus one space between fields."""
        return sum(f.width for f in self.fields) + len(self.fields) - 1


# The customer layouts. Standard: id right-aligned in 8, then first_name 20,
# last_name 20, address 30, city 20, state 6, zip_code 10, one space between;
# the reader takes each field with its following space and only 5 characters
# of zip_code, which it zero-fills to 5. Compact: id in 2, then 20, 20, 30, 20,
# 6, 5, read the same way, without zero-fill.
STANDARD = Layout(
    "standard",
    (
        Field("id", 0, 8, 9, "right"),
        Field("first_name", 9, 20, 21),
        Field("last_name", 30, 20, 21),
        Field("address", 51, 30, 31),
        Field("city", 82, 20, 21),
        Field("state", 103, 6, 7),
        Field("zip_code", 110, 10, 5, "left", 5),
    ),
)

COMPACT = Layout(
    "compact",
    (
        Field("id", 0, 2, 3, "right"),
        Field("first_name", 3, 20, 21),
        Field("last_name", 24, 20, 21),
        Field("address", 45, 30, 31),
        Field("city", 76, 20, 21),
        Field("state", 97, 6, 7),
        Field("zip_code", 104, 5, 5),
    ),
)

PRESETS = {"standard": STANDARD, "compact": COMPACT}


def layouts_from_table(table: DataFrame, name: str | None = None) -> list[Layout]:
    """All layouts of a layout table (columns of ``layout_fields``), or the one named, ordered by name.

    Layouts become column expressions, so their fields come to the driver, once
    each: repeated rows are copies, and of two rows for one field number the least counts.
    """
    if name is not None:
        table = table.filter(F.col("layout") == F.lit(name))
    columns = ["layout", "field_no", "start", "width", "read_width", "field", "align", "fill_to"]
    fields: dict[str, dict[int, Field]] = {}
    for r in table.select(*columns).distinct().orderBy(*columns).collect():
        fill = None if r["fill_to"] is None else int(r["fill_to"])
        field = Field(r["field"], int(r["start"]), int(r["width"]), int(r["read_width"]), r["align"], fill)
        fields.setdefault(r["layout"], {}).setdefault(int(r["field_no"]), field)
    return [Layout(layout, tuple(found[k] for k in sorted(found))) for layout, found in sorted(fields.items())]


def layout_from_table(table: DataFrame, name: str) -> Layout:
    """The layout of that name from a layout table."""
    found = layouts_from_table(table, name)
    if not found:
        raise ValueError(f"layout {name!r} is not in the layout table")
    return found[0]
