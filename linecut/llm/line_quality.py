"""Line-first quality rules: bad lines go first, then documents that lost too much.

Each line is judged by itself: punctuation (a sentence ends in it and it isn't
mostly symbols), navigation (it is a menu of separated items) and boilerplate
(it holds a stock phrase or repeats an earlier line). A document whose remaining
lines hold too small a share of its words is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linecut.llm.textbytes import LOWER, SpanHasher, chunks, window_hashes, word_spans
from linecut.session import ship_code

#: Stock phrases of web pages, lower-cased; a line that holds one is boilerplate.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "uses cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "sign up for our newsletter",
    "click here to",
    "share on facebook",
    "lorem ipsum",
)
SYMBOLS = b"#*$%&|<>"
#: How a sentence may end, as UTF-8.
SENTENCE_ENDS = tuple(x.encode() for x in ".!?:;\"')…”»。！？")
#: Signs between the items of a menu.
SEPARATORS = tuple(x.encode() for x in "|•·›»→")

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept_words")
_SCHEMA = ", ".join(["doc_id bigint", *(f"{m} bigint" for m in _MEASURES), "base_failed boolean", "kept boolean", "clean_text string"])


def _bytes_in(signs: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(signs)] = True
    return table


def _ends_with(data: np.ndarray, ends: np.ndarray, sign: bytes) -> np.ndarray:
    found = ends >= len(sign)
    for k, byte in enumerate(reversed(sign)):
        found &= data[np.maximum(ends - 1 - k, 0)] == byte
    return found


def _places(text: bytes, phrase: bytes) -> list[int]:
    out, at = [], text.find(phrase)
    while at >= 0:
        out.append(at)
        at = text.find(phrase, at + 1)
    return out


def repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether an equal one is in its row at all, and whether one comes earlier."""
    order = np.lexsort((hashes, rows))  # stable: equal items stay in text order
    same = np.zeros(len(rows) + 1, bool)
    same[1:-1] = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    twice, later = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
    twice[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return twice, later


def judge(data: np.ndarray, offsets: np.ndarray, least_share: float) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Measures of every document, and which bytes survive the line rules."""
    rows = len(offsets) - 1
    starts, ends, first = word_spans(data, offsets)
    hasher = SpanHasher(data)
    n_words = np.diff(first)
    marks = np.zeros(len(data) + 1, np.int64)

    def total(flags: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        np.cumsum(flags, out=marks[1:])
        return marks[hi] - marks[lo]

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([offsets[1:], breaks]))
    line_row = np.repeat(np.arange(rows), 1 + np.diff(np.searchsorted(breaks, offsets)))
    first_word, after_word = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    line_words = after_word - first_word
    full = line_words > 0
    _, again = repeated(line_row, np.where(full, hasher(line_start, line_end), np.arange(len(line_row), dtype=np.uint64)))
    again &= full

    closing = np.zeros(len(starts), bool)
    for sign in SENTENCE_ENDS:
        closing |= _ends_with(data, ends, sign)
    closed = np.concatenate([[0], np.cumsum(closing)])
    sentence = closed[after_word] > closed[first_word]
    symbol = _bytes_in(SYMBOLS)[data]
    noisy = 10 * total(symbol, line_start, line_end) > 3 * line_words
    separators = np.zeros(len(full), np.int64)
    alone = ends - starts
    for sign in SEPARATORS:
        is_sign = (alone == len(sign)) & _ends_with(data, ends, sign)
        count = np.concatenate([[0], np.cumsum(is_sign)])
        separators += count[after_word] - count[first_word]
    menu = (separators >= 2) & (5 * separators >= line_words)
    stock = np.zeros(len(full), bool)
    lower = LOWER[data].tobytes()
    for phrase in BOILERPLATE:
        for at in _places(lower, phrase.encode()):
            line = int(np.searchsorted(line_start, at, "right")) - 1
            stock[line] |= at + len(phrase) <= line_end[line]
    good = full & sentence & ~(noisy | menu | stock | again)

    windows, at = window_hashes(hasher(starts, ends), first, 5)
    twice, _ = repeated(np.searchsorted(first, at, "right") - 1, windows)
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + 5, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])

    per_row = lambda values: np.bincount(line_row, values, rows).astype(np.int64)
    out = {
        "n_words": n_words,
        "n_symbols": total(symbol, offsets[:-1], offsets[1:]),
        "n_dup_lines": per_row(again),
        "n_repeat_words": covered[first[1:]] - covered[first[:-1]],
        "kept_words": per_row(np.where(good, line_words, 0)),
    }
    inside = np.zeros(len(data) + 1, np.int64)
    inside[starts] += 1
    np.add.at(inside, ends, -1)
    out["word_chars"] = total((np.cumsum(inside[:-1]) > 0) & ((data & 0xC0) != 0x80), offsets[:-1], offsets[1:])
    out["base_failed"] = (n_words < 10) | (100 * out["n_repeat_words"] > 20 * n_words)
    out["kept"] = ~out["base_failed"] & (out["kept_words"] >= least_share * n_words)

    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, line_start[good], 1)
    np.add.at(edge, np.minimum(line_end[good] + 1, offsets[line_row[good] + 1]), -1)  # with its line break
    return out, np.cumsum(edge[:-1]) > 0


def clean_lines(docs: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Per document: its measures, ``base_failed``, ``kept`` and ``clean_text``, the lines that passed.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored
    and every row gives one row. A null or empty text has no words and fails.
    ``word_chars`` counts code points in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier one,
    ``n_repeat_words`` the words in five-word runs that the text holds twice.
    ``base_failed`` marks texts with under 10 words or over 20% repeated words.
    ``kept`` also asks that the passed lines hold ``least_share`` of the words.
    """
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch):
                found, keep = judge(data, offsets, least_share)
                ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
                text = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep])).cast(pa.string())
                columns = [part.column("doc_id"), *(pa.array(found[m]) for m in (*_MEASURES, "base_failed", "kept")), text]
                yield pa.record_batch(columns, ["doc_id", *_MEASURES, "base_failed", "kept", "clean_text"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(run, _SCHEMA)
