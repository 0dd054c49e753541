"""Hashed word shingles of many texts at once, with NumPy over one byte buffer."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Bytes hashed together; a longer text forms a chunk of its own.
CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambling of each value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _word_hashes(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every run of non-space bytes; the buffer ends with a space."""
    space = _SPACE[buffer]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    # Polynomial prefix sums: the hash of a word is a difference of two, shifted back to its start.
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[buffer] * _powers(_BASE, len(buffer)), out=sums[1:])
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return starts, mix((sums[ends] - sums[starts]) * _powers(inverse, len(buffer))[starts])


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct ``width``-word shingles, as 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer words than ``width`` has its whole word sequence as its one
    shingle; a null, empty or blank text has none. Hash collisions are the only
    departure from comparing the words themselves.
    """
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if chunk and size + len(data) > CHUNK_BYTES:
            yield from _chunk_sets(chunk, width)
            chunk, size = [], 0
        chunk.append(data)
        size += len(data) + 1
    if chunk:
        yield from _chunk_sets(chunk, width)


def _chunk_sets(chunk: list[bytes], width: int) -> Iterator[np.ndarray]:
    buffer = np.frombuffer(b" ".join([*chunk, b""]), np.uint8)
    starts, words = _word_hashes(buffer)
    text_ends = np.cumsum([len(data) + 1 for data in chunk])
    bounds = np.searchsorted(starts, text_ends)
    factors = _powers(np.uint64(0xD6E8FEB86659FD93), width + 1)[1:]
    count = max(0, len(words) - width + 1)
    shingles = np.zeros(count, np.uint64)
    for i in range(width if count else 0):
        shingles += words[i : i + count] * factors[i]
    shingles = mix(shingles)
    first = 0
    for last in bounds:
        n = last - first
        if n >= width:
            yield np.unique(shingles[first : last - width + 1])
        elif n:
            whole = (words[first:last] * factors[:n]).sum(dtype=np.uint64)
            yield mix(np.array([whole ^ np.uint64(n)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
        first = last
