"""Vectorised views of text columns inside Arrow tasks.

A batch of texts is one UTF-8 buffer with document offsets.  Word spans, hashes
of spans and content-chosen anchors are computed over that buffer with numpy, so
no Python loop runs per word.  A *word* is a run of bytes other than space and
the control characters 0x09 to 0x0D; null texts count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

#: Odd multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task`` over batches, which at its end gives the memory it has freed back to the system.

    Spark keeps its Python workers for later tasks.  Idle ones would each hold the most that they ever took.
    """

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return run


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts or binaries back to back, and the offset of each (one more than rows)."""
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    column = column.cast(pa.large_string() if pa.types.is_string(column.type) else pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Runs ``(i, j)`` of whole texts of about ``limit`` units; a longer text is alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, j
        i = j


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    word = np.zeros(len(data) + 2, bool)
    np.logical_not(BLANK[data], out=word[1:-1])
    inside = word[1:-1]
    full = offsets[:-1] < offsets[1:]
    before, after = word[:-2].copy(), word[2:].copy()
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class Hasher:
    """Hashes of any spans of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = self.sums[ends] - self.sums[starts]
        raw *= powers(BASE_INVERSE, len(self.sums))[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def grams(self, k: int) -> np.ndarray:
        """Hash of the ``k`` values from every position that has as many."""
        n = len(self.sums) - k
        raw = self.sums[k:] - self.sums[:n]
        raw *= powers(BASE_INVERSE, n)
        return mix(raw)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Hasher(BYTE_VALUES[data]).spans(starts, ends)


def anchor_runs(
    values: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[Hasher, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of each text by the anchor that their content selects.

    The anchor of a window is its ``gram`` values with the smallest hash, the
    leftmost of equals, so equal windows have equal anchors at equal offsets.
    Windows never cross texts.  Returns the hasher, then for each run of
    consecutive windows with one anchor: the anchor's hash, its position, and
    the first and last window start.
    """
    hasher, none = Hasher(values), np.empty(0, np.int64)
    n = len(values)
    if n < window:
        return hasher, none.astype(np.uint64), none, none, none
    hashes = hasher.grams(gram)
    low = np.uint64((1 << 28) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, step = window - gram + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[: step - width], least[width - step :])
    anchors = (least & low).astype(np.int64)
    for end in offsets[1:-1]:  # windows that would cross into the next text
        anchors[max(0, end - window + 1) : end] = -1
    cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    first = np.concatenate([[0], cuts])
    last = np.concatenate([cuts, [len(anchors)]]) - 1
    at = anchors[first]
    good = at >= 0
    first, last, at = first[good], last[good], at[good]
    return hasher, hashes[at], at, first, last
