"""Column expressions for slicing, cleaning, padding and checking fixed-width text."""

from linecut.functions.checks import REASONS, misfit_reason, separators_ok, shape_ok, zip_class
from linecut.functions.text import (
    BYTE_ORDER_MARK,
    UNICODE_WHITESPACE,
    char_at,
    clean_line,
    digits_only,
    drop_trailing_cr,
    is_blank,
    join_fields,
    left_justify,
    right_justify,
    slice_chars,
    strip_ws,
    utf8_bytes,
    zero_fill,
)

__all__ = [
    "BYTE_ORDER_MARK",
    "REASONS",
    "UNICODE_WHITESPACE",
    "char_at",
    "clean_line",
    "digits_only",
    "drop_trailing_cr",
    "is_blank",
    "join_fields",
    "left_justify",
    "misfit_reason",
    "right_justify",
    "separators_ok",
    "shape_ok",
    "slice_chars",
    "strip_ws",
    "utf8_bytes",
    "zero_fill",
    "zip_class",
]
