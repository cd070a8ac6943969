"""Read records in which a text field outgrew its width and pushed the rest of the line out of place."""

from __future__ import annotations

import re

import numpy as np

from linecut.layout import Layout

ID = re.compile(r" *[0-9]+")


def _starts_well(value: str) -> bool:
    """A field begins with a space only if it holds nothing else."""
    return not value.startswith(" ") or not value.strip(" ")


def only_reading(line: str, layout: Layout, grown: tuple[int, int]) -> list[str] | None:
    """The fields of a line too long for ``layout``, if it can be cut in exactly one way; else None.

    Fields keep their written widths and have one space between them. Only those from
    ``grown[0]`` up to, without, ``grown[1]`` may be longer; a longer one has no space at either end and no two in a row.

    The fields before and after have fixed places. In between, the ways to begin a field at
    each character are counted from left to right. A longer field may begin anywhere after
    the last double space, which makes its ways a difference of two running sums. So the work grows with the
    length of the line, not with the number of readings.
    """
    widths = [f.width for f in layout.fields]
    head, at = [], 0
    for w in widths[: grown[0]]:
        head.append((at, at + w))
        at += w + 1
    tail, end = [], len(line)
    for w in reversed(widths[grown[1] :]):
        tail.insert(0, (end - w, end))
        end -= w + 1
    fixed = [line[a:b] for a, b in head + tail]
    gaps = [b for _, b in head] + [a - 1 for a, _ in tail]
    if end <= at or any(line[g] != " " for g in gaps) or not all(map(_starts_well, fixed[1:])) or not ID.fullmatch(fixed[0]):
        return None

    space = np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32
    spaces = np.concatenate([[0], np.cumsum(space)])
    closes, opens = space[: end + 1], ~space[: end + 1]
    closes_long = np.concatenate([[False], closes[1:] & opens[:-1]])
    # A longer field that ends before e begins after the last double space that lies before e - 1.
    double = np.flatnonzero(closes[: end - 1] & closes[1:end])
    earliest = np.zeros(end + 1, np.int64)
    earliest[double + 2] = double + 1
    earliest = np.maximum.accumulate(earliest)
    places = np.arange(end + 1)

    ways = np.zeros(end + 1, np.int64)
    ways[at] = 1
    begun = []  # for each field its width and the ways to begin it at each character
    for w in widths[grown[0] : grown[1]]:
        begun.append((w, ways))
        n = max(end + 1 - w, 0)  # a field of this width may begin at so many characters
        same = ways[:n] * (opens[:n] | (spaces[w : end + 1] - spaces[:n] == w))
        total = np.concatenate([[0], np.cumsum(ways * opens)])
        longer = total[:n] - total[np.minimum(earliest[w:], places[:n])]
        ended = np.zeros(end + 1, np.int64)
        ended[w:] = closes[w:] * same + closes_long[w:] * longer
        ways = np.concatenate([[0], ended[:-1]])
    if ended[end] != 1:
        return None

    cuts, e = [], end
    for w, ways in reversed(begun):
        s = e - w
        if s < 0 or not ways[s] or not (opens[s] or spaces[e] - spaces[s] == w):
            s = int(earliest[e] + np.flatnonzero(ways[earliest[e] : s] * opens[earliest[e] : s])[0])
        cuts.insert(0, line[s:e])
        e = s - 1
    return [*fixed[: grown[0]], *cuts, *fixed[grown[0] :]]


def recovered_values(cut: list[str], layout: Layout) -> list[str]:
    """The values of a cut line as the parser gives them: without outer whitespace, and zero-filled where the layout says so."""
    values = []
    for value, field in zip(cut, layout.fields, strict=True):
        if field.fill_to:
            value = value[: field.read_width]
        value = value.strip()
        values.append(value.zfill(field.fill_to) if field.fill_to else value)
    return values
