"""String column expressions for fixed-width records.

Every function here returns a Spark ``Column`` built from built-in functions,
so parsing and formatting run inside whole-stage code generation on the
executors. Positions and widths count code points, as Spark's ``substring``
and ``char_length`` do.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace that Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Spark's plain trim() removes only U+0020, so the set is passed explicitly.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f\x20"
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text is kept.

    Padding is almost always U+0020, which the plain ``trim`` removes cheaply;
    the full-set ``btrim`` then only walks what is left. U+0020 belongs to the
    set, so the result equals a single full-set strip.
    """
    return F.btrim(F.trim(_col(c)), F.lit(UNICODE_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for an empty line or one made only of Unicode whitespace."""
    return strip_ws(c) == F.lit("")


def slice_chars(c: Column | str, start: int, end: int) -> Column:
    """Code points ``[start, end)`` (0-based, half-open); '' past the end."""
    return F.substring(_col(c), start + 1, end - start)


def char_at(c: Column | str, position: int) -> Column:
    """The code point at a 0-based position, or '' past the end."""
    return F.substring(_col(c), position + 1, 1)


def clean_line(c: Column | str) -> Column:
    """Drop one trailing CR (a CRLF file) and one leading byte-order mark."""
    c = _col(c)
    no_cr = F.when(c.endswith("\r"), F.lit(1)).otherwise(F.lit(0))
    trimmed = F.substring(c, F.lit(1), F.char_length(c) - no_cr)
    return F.when(
        trimmed.startswith(BYTE_ORDER_MARK),
        F.substring(trimmed, F.lit(2), F.char_length(trimmed)),
    ).otherwise(trimmed)


def drop_trailing_cr(c: Column | str) -> Column:
    """Drop one trailing CR only."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.char_length(c) - 1)).otherwise(c)


def zero_fill(c: Column | str, width: int) -> Column:
    """Python's ``str.zfill``: pad with zeros after a leading sign, never truncate.

    A value already ``width`` long or longer is returned unchanged; '' becomes
    ``width`` zeros. Spark's ``lpad`` alone would truncate long values and put
    the zeros in front of a sign.
    """
    c = _col(c)
    signed = c.startswith("+") | c.startswith("-")
    return (
        F.when(F.char_length(c) >= width, c)
        .when(signed, F.concat(F.substring(c, 1, 1), F.lpad(F.substring(c, F.lit(2), F.char_length(c)), width - 1, "0")))
        .otherwise(F.lpad(c, width, "0"))
    )


def right_justify(c: Column | str, width: int) -> Column:
    """Pad with spaces in front up to ``width`` code points; never truncate."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.char_length(c), F.lit(width)), " ")


def left_justify(c: Column | str, width: int) -> Column:
    """Pad with spaces after up to ``width`` code points; never truncate."""
    c = _col(c)
    return F.rpad(c, F.greatest(F.char_length(c), F.lit(width)), " ")


def join_fields(cols: Iterable[Column | str], sep: str = " ") -> Column:
    """Join values with a separator, writing NULL as '' so every value keeps its place.

    ``concat_ws`` alone skips NULLs, which would shift every later field.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit("")) for c in cols])


def utf8_bytes(c: Column | str) -> Column:
    """UTF-8 byte length of a string."""
    return F.octet_length(_col(c)).cast("bigint")


def digits_only(c: Column | str, min_len: int, max_len: int) -> Column:
    """True when the value is ``min_len`` to ``max_len`` ASCII digits."""
    return _col(c).rlike(f"^[0-9]{{{min_len},{max_len}}}$")
