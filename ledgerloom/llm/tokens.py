"""Word splitting and hashing of whole Arrow text columns inside Spark tasks.

The functions work on the UTF-8 bytes of many texts at once. Both word classes
treat every byte of a non-ASCII character as part of a word, so bytes and code
points give the same words. A word is represented by a 64-bit code; equal words
have equal codes in every task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time; bounds the memory for one long text.
PIECE = 1 << 20
#: Bytes of text that callers take at a time (one longer text still stays whole).
CHUNK = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_JOIN = np.uint64(0xD6E8FEB86659FD93)

#: Runs of anything but white space.
UNSPACED = np.ones(256, bool)
UNSPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Runs of digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_powers = np.ones(0, np.uint64), np.ones(0, np.uint64)


class Words(NamedTuple):
    """Words of several texts; those of text ``i`` are ``first[i]:first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.code))


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """Let a function over record batches give its freed memory back to the system when its task ends.

    Python workers live on between tasks, and would keep it beside the memory that the executor's other stages need.
    """
    @wraps(run)
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)
    return task


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8), ends.astype(np.int64)


def chunks(offsets: np.ndarray, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of texts of up to ``size`` bytes together, or of one longer text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, min(to, n)
        at = to


def mix(code: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes all output bits."""
    code = code ^ (code >> np.uint64(30))
    code = code * np.uint64(0xBF58476D1CE4E5B9)
    code ^= code >> np.uint64(27)
    code *= np.uint64(0x94D049BB133111EB)
    return code ^ (code >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        def table(base: int) -> np.ndarray:
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)
        _powers = table(_BASE), table(pow(_BASE, -1, 1 << 64))
    return _powers


def _piece_end(data: np.ndarray, letters: np.ndarray, lo: int, stop: int) -> int:
    """Where a piece that begins at ``lo`` ends without splitting a word."""
    hi = lo + PIECE
    while hi < stop:
        gaps = np.flatnonzero(~letters[data[hi - 4096 : hi]])
        if gaps.size:
            return hi - 4096 + int(gaps[-1]) + 1
        hi += 4096
    return stop


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, fold: bool = False) -> Words:
    """Find and hash the words of the texts that ``offsets`` cuts from ``data``.

    ``letters`` says for each byte whether it belongs to a word; ``fold`` lower-cases A-Z first.
    """
    starts, ends, codes = [], [], []
    lo, stop = int(offsets[0]), int(offsets[-1])
    while lo < stop:
        hi = _piece_end(data, letters[_LOWER] if fold else letters, lo, stop)
        part = _LOWER[data[lo:hi]] if fold else data[lo:hi]
        inside = np.zeros(hi - lo + 2, bool)
        inside[1:-1] = letters[part]
        cut = np.zeros(hi - lo + 1, bool)
        cut[offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi, "right")] - lo] = True
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        power, inverse = _power_tables(hi - lo)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[: hi - lo], out=total[1:])
        codes.append(mix((total[end] - total[start]) * inverse[start]))
        starts.append(start + lo)
        ends.append(end + lo)
        lo = hi
    if not codes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(offsets), np.int64), none, none, np.zeros(0, np.uint64))
    start = np.concatenate(starts)
    return Words(np.searchsorted(start, offsets), start, np.concatenate(ends), np.concatenate(codes))


def rolling(code: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring codes, in order."""
    n = len(code) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, block, size, taken = np.full(n, width, np.uint64), code, 1, 0
    while True:
        if width & size:
            out = mix(out * _JOIN + block[taken : taken + n])
            taken += size
        if size * 2 > width:
            return out
        block = mix(block[:-size] * _JOIN + block[size:])
        size *= 2


def sequence_codes(code: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each sequence of codes from ``start`` to before ``end``, of any lengths."""
    power, inverse = _power_tables(len(code) + 1)
    total = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * power[: len(code)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def signed(code: np.ndarray) -> np.ndarray:
    """64-bit codes as Spark's long."""
    return code.view(np.int64) if code.flags.c_contiguous else np.ascontiguousarray(code).view(np.int64)


def list_column(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose row ``i`` holds ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values, type=kind))
