"""Repetition rules: how much of a text lies inside n-grams and lines that it repeats.

Rolling hashes of several n-gram lengths are taken over whole texts in numpy,
many texts at a time. The work is row by row: no shuffle, and no text is
compared with another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from contentscope.llm.texts import RollingHash, release_memory, text_slices

#: Largest share of a text's word characters inside n-grams that repeat an earlier one, by n (the published Gopher
#: limits).
NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters in lines that repeat an earlier line.
LINE_SHARE = 0.20
MIN_WORDS = 50
#: Largest percentage of words inside 3-word windows found twice or more.
MAX_REPEAT_PERCENT = 50

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

COLUMNS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "dup_line_share": pa.float64(), "dup_ngram_share": pa.float64(),
    "base_failed": pa.bool_(), "kept": pa.bool_(),
}

_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_SALT = np.uint64(0x9E3779B97F4A7C15)


def _is_one_of(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_BREAKS, _SYMBOLS = _is_one_of(WHITE_SPACE), _is_one_of(SYMBOLS)


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(twice, keys)
    at[at == len(twice)] = 0
    return twice[at] == keys


def _later_copies(keys: np.ndarray) -> np.ndarray:
    """Which keys equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), bool)
    later[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
    return later


def _covered(windows: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in windows of ``length`` words that begin at ``windows``."""
    edges = np.zeros(n_words + 1, np.int32)
    edges[windows] += 1
    edges[windows + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure_texts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of ``COLUMNS`` for texts that lie back to back in ``data``."""
    n = len(bounds) - 1
    filled = bounds[:-1] < bounds[1:]
    text_starts, text_ends = bounds[:-1][filled], bounds[1:][filled]

    in_word = ~_BREAKS[data]
    begins, ends = in_word.copy(), in_word.copy()
    begins[1:] &= ~in_word[:-1]
    ends[:-1] &= ~in_word[1:]
    begins[text_starts] = in_word[text_starts]
    ends[text_ends - 1] = in_word[text_ends - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text_of = np.searchsorted(bounds, start, "right") - 1
    salt = (np.arange(n, dtype=np.uint64) + np.uint64(1)) * _SALT
    chars_before = _running((data & 0xC0) != 0x80)
    chars = chars_before[end] - chars_before[start]
    per_text = lambda of, weights=None: np.bincount(of, weights, n).astype(np.int64)
    word_chars = per_text(text_of, chars)
    hashes = RollingHash(_BYTE_CODES[data])

    newlines = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate((text_starts, newlines + 1)))
    line_end = np.sort(np.concatenate((newlines, text_ends)))
    words_before = _running(chars)
    first_word, end_word = np.searchsorted(start, line_start), np.searchsorted(start, line_end)
    worded = first_word < end_word
    line_start, line_end, first_word, end_word = (x[worded] for x in (line_start, line_end, first_word, end_word))
    line_text = text_of[first_word]
    copies = _later_copies(hashes.of(line_start, line_end) ^ salt[line_text])
    copied_chars = per_text(line_text[copies], (words_before[end_word] - words_before[first_word])[copies])

    words = RollingHash(hashes.of(start, end))
    at, length, shares = np.arange(max(0, len(start) - 2)), 3, {}
    at = at[text_of[at] == text_of[at + 2]]
    for longer in (*NGRAM_SHARES, None):
        keys = words.of(at, at + length) ^ salt[text_of[at]]
        repeated = _repeated(keys)
        at, keys = at[repeated], keys[repeated]
        if length == 3:
            repeat_words = per_text(text_of[_covered(at, length, len(start))])
        else:
            covered = _covered(at[_later_copies(keys)], length, len(start))
            shares[length] = per_text(text_of[covered], chars[covered]) / np.maximum(word_chars, 1)
        if longer:  # a longer n-gram repeats only where the shorter ones at both its ends do
            found = np.zeros(len(start) + longer, bool)
            found[at] = True
            at = at[found[at + longer - length]]
            at = at[text_of[at] == text_of[at + longer - 1]]
            length = longer

    n_words = per_text(text_of)
    line_share = copied_chars / np.maximum(word_chars, 1)
    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)
    repetitive = line_share > LINE_SHARE
    for length, limit in NGRAM_SHARES.items():
        repetitive |= shares[length] > limit
    return {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": np.diff(_running(_SYMBOLS[data])[bounds]),
        "n_dup_lines": per_text(line_text[copies]), "n_repeat_words": repeat_words,
        "dup_line_share": line_share, "dup_ngram_share": shares[min(NGRAM_SHARES)],
        "base_failed": base_failed, "kept": ~(base_failed | repetitive),
    }


def _measure(column: pa.Array) -> pa.Array:
    parts = [measure_texts(*part) for part in text_slices(column)]
    joined = [pa.array(np.concatenate([p[name] for p in parts]) if parts else [], kind)
              for name, kind in COLUMNS.items()]
    release_memory()
    return pa.StructArray.from_arrays(joined, names=list(COLUMNS))


def repetition(text: Column) -> Column:
    """A struct of ``COLUMNS`` for each text.

    Words are runs of characters other than ASCII white space. ``kept`` is
    false for texts under ``MIN_WORDS`` words, with too many words in repeated
    3-word windows, or with too many characters inside repeated n-grams or
    lines. A null or empty text has no words, so it is not kept. Equal rows get
    equal results; a text of any length is measured whole.
    """
    kinds = {pa.int64(): "long", pa.float64(): "double", pa.bool_(): "boolean"}
    schema = ", ".join(f"{name} {kinds[kind]}" for name, kind in COLUMNS.items())
    return F.arrow_udf(_measure, schema)(text)
