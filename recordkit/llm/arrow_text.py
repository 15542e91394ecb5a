"""Texts of Arrow batches as one flat byte array, and vectorised hashes of their words.

Tasks handle many texts at once: the texts of a slice lie back to back in one numpy array
with their boundaries, so every step below is a few array operations instead of a loop
over texts or words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled together by one step of a task; a longer single text forms its own slice. A step
# needs some 20 times as much memory.
SLICE_BYTES = 500_000

_POWER_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWER_INVERSE = pow(_POWER_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixing function (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
# Everything but letters, digits and the bytes of other scripts.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

with np.errstate(over="ignore"):
    _BYTE_VALUE = mix((ASCII_LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))

_powers = {_POWER_BASE: np.ones(1, np.uint64), _POWER_INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def release_memory() -> None:
    """Return freed memory to the system.

    Python workers live as long as their executor and share its memory with the JVM, but the
    allocators keep what a task has freed. Where the C library can't trim, it keeps it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges [start, end) of ``column`` whose texts together stay below ``limit``
    bytes, or hold one longer text. After the last, freed memory is released."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, n, done = 0, len(sizes), 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield start, end
        start, done = end, int(sizes[end - 1])
    release_memory()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string array: text i is ``bytes[offsets[i]:offsets[i+1]]``;
    NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, first word of each text and the end) for all words.

    Words are runs of bytes that aren't in ``gaps`` (ASCII white space). A word never spans
    two texts.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~gaps[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    ends[lasts] = inside[lasts]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end, first word of each text and the end) for all words, as
    :func:`word_bounds` finds them; ASCII letters hash alike in either case."""
    start, end, first = word_bounds(data, offsets, gaps)
    if not len(data):
        return np.zeros(0, np.uint64), start, end, first
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power_table(_POWER_BASE, len(data)), out=sums[1:])
    value = (sums[end] - sums[start]) * _power_table(_POWER_INVERSE, len(data))[start]
    return mix(value), start, end, first


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the distinct ``words``-word shingles of each text, sorted.

    A text with fewer words has its whole word sequence as one shingle; without words it
    has none.
    """
    data, offsets = flat_bytes(texts)
    word, _, _, first = word_hashes(data, offsets)
    n_words = np.diff(first)
    counts = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    total = int(bounds[-1])
    if not total:
        return np.zeros(0, np.uint64), bounds
    at = np.arange(total) + np.repeat(first[:-1] - bounds[:-1], counts)
    used = np.repeat(np.minimum(n_words, words), counts)
    padded = np.concatenate((word, np.zeros(words, np.uint64)))
    hashes = used.astype(np.uint64)
    for j in range(words):
        term = padded[at + j] * np.uint64((2 * j + 1) * 0xA24BAED4963EE407 % (1 << 64) | 1)
        hashes += np.where(j < used, mix(term), np.uint64(0)) if total and used.min() <= j else mix(term)
    hashes = mix(hashes)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    fresh = np.ones(total, bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][counts > 0]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return hashes[fresh], kept[bounds]
