"""Plain measures of many texts at once: words, symbols, repeats and letter shares."""

from __future__ import annotations

import numpy as np

from holdscope.llm.words import Slice, find_words, hash_spans, windows

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_RANGES = {"upper_share": (65, 91), "digit_share": (48, 58), "foreign_share": (128, 256)}
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("words", "word_length", "symbol_share", "repeat_share", "repeated_line_share", "distinct_share",
            "punctuation_share", "line_words", *_RANGES)


def by_text(mask: np.ndarray, part: Slice) -> np.ndarray:
    """How many bytes of each text are marked."""
    total = np.append(0, np.cumsum(mask))
    return total[part.bounds[1:]] - total[part.bounds[:-1]]


def lines(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every line, in order."""
    breaks = np.flatnonzero(part.data == 10)
    filled = np.diff(part.bounds) > 0
    start = np.union1d(part.bounds[:-1][filled], np.setdiff1d(breaks + 1, part.bounds))
    return start, np.append(start, len(part.data))[1:]


def again(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its text has had an equal one before, and whether it has another at all."""
    order = np.lexsort((value, row))
    same = (row[order][1:] == row[order][:-1]) & (value[order][1:] == value[order][:-1])
    before, other = np.zeros(len(row), dtype=bool), np.zeros(len(row), dtype=bool)
    before[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return before, other


def measure(part: Slice) -> dict[str, np.ndarray]:
    """The measures in ``BASE`` and ``FEATURES`` for each text of a slice."""
    data = part.data
    row, start, end = find_words(part)
    word = hash_spans(data, start, end)
    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    words = np.bincount(row, minlength=part.rows)
    chars = np.bincount(row, letters[end] - letters[start], part.rows).astype(np.int64)
    symbols = by_text(_SYMBOL[data], part)

    first, last = lines(part)
    # A line's own text ends before its line break.
    last = last - (data[last - 1] == 10) if len(last) else last
    used = np.searchsorted(start, last) > np.searchsorted(start, first)
    first, last = first[used], last[used]
    line_row = np.searchsorted(part.bounds, first, "right") - 1
    copied = again(line_row, hash_spans(data, first, last))[0]
    dup_lines = np.bincount(line_row, copied, part.rows).astype(np.int64)

    at, value = windows(row, word, 3)
    at = at[again(row[at], value)[1]]
    repeated = np.zeros(len(row) + 3, dtype=bool)
    for k in range(3):
        repeated[at + k] = True
    repeats = np.bincount(row, repeated[:len(row)], part.rows).astype(np.int64)

    n, size = np.maximum(words, 1), np.maximum(by_text(np.ones(len(data), dtype=bool), part), 1)
    count = np.bincount(line_row, minlength=part.rows)
    seen = np.bincount(row, ~again(row, word)[0], part.rows)
    plain = (data > 32) & (data < 127) & ~((data >= 48) & (data < 58)) & ~(((data | 32) >= 97) & ((data | 32) < 123))
    return dict(zip(BASE, (words, chars, symbols, dup_lines, repeats), strict=True)) | {
        "words": words, "word_length": chars / n, "symbol_share": symbols / n, "repeat_share": repeats / n,
        "repeated_line_share": dup_lines / np.maximum(count, 1), "distinct_share": seen / n,
        "punctuation_share": by_text(plain, part) / size, "line_words": words / np.maximum(count, 1),
    } | {name: by_text((data >= a) & (data < b), part) / size for name, (a, b) in _RANGES.items()}
