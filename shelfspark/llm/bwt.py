"""Repeated windows from merged Burrows-Wheeler transforms.

A corpus slice is cut into shards.  Each shard gets its own suffix order and its
transform: for every suffix, in order, the symbol that stands before it.  The
merge never compares suffixes again.  It keeps only an *interleave*, the shard
that each place of the merged order comes from, and refines it: reading the
transforms in interleave order and dealing the entries by their symbols orders
all suffixes one symbol deeper.  Places that the refinement has not told apart at
depth ``window`` share a common prefix of that length: these blocks are the
repeated intervals.

A symbol is a group of up to four bytes, as many as leave 65,536 distinct ones,
so one step advances several bytes.
"""

from __future__ import annotations

import numpy as np

#: Least bytes per shard, and shards merged at once unless they would grow too large.
SHARD_BYTES = 1 << 17
SHARDS = 4
#: Sort keys hold 21 bits for a place in a shard and 8 for the shard.
MOST_BYTES = 1 << 21
MOST_SHARDS = 1 << 8


def _symbols(data: np.ndarray, shards: np.ndarray) -> tuple[int, np.ndarray]:
    """Bytes per symbol, and the symbol that starts at each place; order is that of the bytes."""
    present = np.zeros(256, bool)
    present[data] = True
    dense = (np.cumsum(present) - 1).astype(np.int32)[data]
    sigma, width, code = int(present.sum()), 1, dense
    best = width, dense.astype(np.uint16)
    while width < 4 and sigma ** (width + 1) <= 1 << 25:
        code = code * np.int32(sigma)
        for a, b in zip(shards[:-1], shards[1:], strict=True):
            code[a:b] += np.roll(dense[a:b], -width)
        width += 1
        seen = np.zeros(sigma**width, bool)
        seen[code] = True
        if np.count_nonzero(seen) > 1 << 16:
            break
        best = width, (np.cumsum(seen, dtype=np.int32) - 1)[code].astype(np.uint16)
    return best


def _suffix_order(symbol: np.ndarray, width: int, depth: int) -> np.ndarray:
    """Places of one circular shard, sorted by at least ``depth`` bytes, by prefix doubling."""
    bits, done, rank = np.uint64(21), width, symbol.astype(np.uint64)
    places = np.arange(len(symbol), dtype=np.uint64)
    second = np.zeros_like(rank)
    while True:
        key = np.sort((((rank << bits) | second) << bits) | places)
        order = (key & np.uint64(MOST_BYTES - 1)).astype(np.int64)
        if done >= depth:
            return order
        key >>= bits
        fresh = np.zeros(len(key), np.uint64)
        np.cumsum(key[1:] != key[:-1], out=fresh[1:])
        rank = np.empty_like(fresh)
        rank[order] = fresh
        second = np.roll(rank, -done)
        done *= 2


def repeated_blocks(data: np.ndarray, shards: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the shards' transforms down to depth ``window``.

    ``shards`` holds the offset of each shard and the end.  Returns all places in
    merged order, and for each whether it opens a new block of places that share
    their next ``window`` bytes.  Shards are read as circles, so the caller keeps
    to windows that end inside its own texts.
    """
    sizes = np.diff(shards)
    if len(sizes) > MOST_SHARDS or sizes.max() > MOST_BYTES:
        raise ValueError(f"{len(data)} bytes in {len(sizes)} shards are too many to merge at once")
    width, joint = _symbols(data, shards)
    places, before = [], []
    for a, b in zip(shards[:-1], shards[1:], strict=True):
        order = _suffix_order(joint[a:b], width, window)
        places.append(order + a)
        before.append(joint[a:b][(order - width) % (b - a)].astype(np.uint64) << np.uint64(48))
    key = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    for back in range(window % width):  # the bytes that whole symbols leave over
        for a, b in zip(shards[:-1], shards[1:], strict=True):
            lead = np.roll(data[a:b], -back).astype(np.uint64)
            key[a:b] |= lead << np.uint64(40 - 8 * back)
    key.sort()
    shard = np.uint64(0xFF)
    opens = np.concatenate([[True], (key[1:] ^ key[:-1]) > shard])
    for _ in range(window // width):
        key &= shard
        key |= np.cumsum(opens).astype(np.uint64) << np.uint64(16)
        own = key & shard
        for k, symbols in enumerate(before):
            key[np.flatnonzero(own == k)] |= symbols
        key.sort()
        opens[1:] = (key[1:] ^ key[:-1]) > shard
    merged, own = np.empty(len(data), np.int64), key & shard
    for k, order in enumerate(places):
        merged[np.flatnonzero(own == k)] = order
    return merged, opens


def repeated_windows(texts: list[bytes], counts: np.ndarray, window: int) -> list[np.ndarray]:
    """For each text, which of its first ``count`` windows an earlier text of the list holds as well."""
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = min(max(SHARD_BYTES, -(-len(data) // SHARDS)), max(1, MOST_BYTES - int(lengths.max())))
    cuts = np.unique(starts[np.searchsorted(ends, np.arange(0, len(data), size), "right")])
    merged, opens = repeated_blocks(data, np.append(cuts, len(data)), window)
    owner = np.full(len(data), len(texts), np.int64)  # no window of ours starts there
    for i, (a, n) in enumerate(zip(starts.tolist(), counts.tolist(), strict=True)):
        owner[a : a + n] = i
    block = np.cumsum(opens) - 1
    first = np.minimum.reduceat(owner[merged], np.flatnonzero(opens))
    again = np.empty(len(data), bool)
    again[merged] = first[block] < owner[merged]
    return [again[a : a + n] for a, n in zip(starts.tolist(), counts.tolist(), strict=True)]
