"""Words of whole texts: native word expressions, and vectorised word hashes for Arrow tasks.

A word is a run of characters other than space and the control characters TAB to CR
(``[^\\x20\\x09-\\x0D]+``). Inside Arrow tasks a text is never cut into Python strings: each
word becomes one 64-bit hash, computed over the UTF-8 bytes of a whole batch at once. Hashes
depend on the bytes alone, so every task and every run agrees on them.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]+"

_P = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CHUNK = 1 << 19
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def frugal(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Makes a task give memory back as soon as it no longer uses it.

    Spark keeps Python workers for later tasks. What the Arrow memory pool and the C library
    hold in reserve would add to the memory of all that runs on the machine afterwards.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = pa.default_memory_pool()
        try:
            for batch in task(batches):
                yield batch
                del batch
                pool.release_unused()
        finally:
            pool.release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
                trim(0)
    return run


def word_array(text: Column) -> Column:
    """The words of a text as an array; NULL and blank texts give an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z only."""
    return F.translate(text, _UPPER, _UPPER.lower())


def _byte_values(fold_case: bool) -> np.ndarray:
    """Value of each byte in a word's hash: 0 for white space, else the (folded) byte plus 1."""
    v = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        v[65:91] = v[97:123]
    v[[9, 10, 11, 12, 13, 32]] = 0
    return v


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_IS_WORD = _VALUES[False] > 0
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of _P and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, _CHUNK * 2)
        for name, base in (("up", _P), ("down", pow(_P, -1, 1 << 64))):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            _powers[name] = np.multiply.accumulate(p)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads a 64-bit value over all its bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, start of each text plus the end); a NULL text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    o = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0 or o[-1] == o[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[o[0]: o[-1]], o - o[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte of each word, byte after each word, index of each text's first word plus the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends = inside
    ends[:-1] &= ~inside[1:] | begins[1:]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """(a 64-bit hash of every word, index of each text's first word plus the end).

    ``fold_case`` lower-cases A to Z first. Temporary memory is bounded by a chunk of words
    of about half a megabyte, or by the longest single word.
    """
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    out = np.empty(len(starts), dtype=np.uint64)
    values = _VALUES[fold_case]
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + _CHUNK)))
        lo, hi = int(starts[a]), int(ends[b - 1])
        up, down = _power_table(hi - lo)
        at = starts[a:b] - lo
        out[a:b] = np.add.reduceat(values[data[lo:hi]] * up[: hi - lo], at) * down[at]
        a = b
    return mix(out), bounds


def pair_up(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two adjoining (or overlapping) windows from their own hashes."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` words, by doubling: a window is two half-length windows.

    The halves overlap when the length is odd. Windows may cross text ends; callers leave
    those out with ``window_starts``.
    """
    if length == 1:
        return words
    half = (length + 1) // 2
    h = window_hashes(words, half)
    shift = length - half
    return pair_up(h[: len(h) - shift], h[shift:]) if len(h) > shift else h[:0]


def window_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(position of every window of ``length`` words that lies in one text, that text's index)."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(text)) - first[text] + bounds[:-1][text], text


def byte_letters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for
    themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
