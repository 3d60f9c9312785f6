"""Words, word hashes and shingles of many texts at once, with numpy.

Texts come as Arrow string arrays.  Everything works on their UTF-8 bytes in
blocks of about ``BLOCK_BYTES``, so memory stays level however many texts a
batch holds; one longer text is a block of its own, hashed piece by piece.  A
null text is empty.

A word's hash is a polynomial over a random value per byte, read off one
running sum, then mixed; A-Z count as a-z.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C1B  # odd; 3 modulo 8
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, _MASK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """n fixed pseudo-random 64-bit values."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 32)) * np.uint64(_BASE))


def _byte_values() -> np.ndarray:
    table = seeds(256, 1)
    table[65:91] = table[97:123]
    return table


_BYTES = _byte_values()

#: Bytes that belong to a word: all but ASCII white space, or letters,
#: digits and everything beyond ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _powers(base: int, size: int) -> np.ndarray:
    """base ** 0, base ** 1, ... in 64 bits."""
    first = lambda step, n: np.multiply.accumulate(np.array([1] + [step] * (n - 1), np.uint64))
    rows = first(pow(base, 1024, _MASK + 1), -(-size // 1024))
    return (rows[:, None] * first(base, 1024)).ravel()[:size]


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python in batches of at most ``rows``, unless the session
    asks for fewer: the default of 10,000 long texts fills a task's memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts together and the n + 1 offsets between them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` bytes each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def hashes(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and their bounds by text, block by block."""
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in blocks(offsets):
        part = offsets[first:last + 1]
        words = Words(data[part[0]:part[-1]], part - part[0], kind)
        found.append(words.hashes)
        counts.append(np.diff(words.bounds))
    return np.concatenate(found), np.cumsum(np.concatenate(counts))


class Words:
    """The words of some texts: ``hashes``, byte ranges ``starts`` to
    ``ends``, and ``bounds``: words ``bounds[i]`` to ``bounds[i + 1]`` are
    those of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = NOT_SPACE):
        inside = kind[data]
        n = len(data)
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        before = np.zeros(n, bool)
        before[1:] = inside[:-1]
        self.starts = np.flatnonzero(inside & (~before | edge[:n]))
        after = np.zeros(n, bool)
        after[:-1] = inside[1:]
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = ranges_hash(data, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``width`` words of each text, repeats
        included, and their bounds by text.  A text with fewer words, but not
        none, has one: the whole sequence."""
        counts = np.diff(self.bounds)
        ends = np.repeat(self.bounds[1:], counts)
        at = np.arange(len(self.hashes))
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        total = np.zeros(len(at), np.uint64)
        for k, weight in enumerate(seeds(width, 2) | np.uint64(1)):
            total += np.where(at + k < ends, padded[k:k + len(at)], np.uint64(0)) * weight
        keep = at + width <= ends
        short = (counts > 0) & (counts < width)
        keep[self.bounds[:-1][short]] = True
        sizes = np.where(short, 1, np.maximum(counts - width + 1, 0))
        return mix(total[keep]), np.concatenate([[0], np.cumsum(sizes)])


def ranges_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = _BYTES) -> np.ndarray:
    """The hash of the bytes from each start to its end; the ranges come in
    order and don't overlap.  Long data takes memory for a piece at a time."""
    found, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES, side="right")))
        part = data[begin:ends[last - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * _powers(_BASE, len(part)), out=sums[1:])
        low, high = starts[first:last] - begin, ends[first:last] - begin
        found[first:last] = (sums[high] - sums[low]) * _powers(_INVERSE, len(part) + 1)[low] + (high - low).astype(np.uint64)
        first = last
    return mix(found)
