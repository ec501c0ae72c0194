"""Whole-batch word hashing over the UTF-8 bytes of an Arrow string column.

Texts reach Python in Arrow batches. The helpers here cut a batch into blocks of bounded bytes,
find all words of a block with numpy and hash them in one pass, so no Python code runs per word.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Byte classes for finding words: 0 separates words, other values must not mix within a word.
_BLANKS = [0x20, *range(0x09, 0x0E)]
NOT_BLANK = np.ones(256, np.uint8)
NOT_BLANK[_BLANKS] = 0
LETTER_OR_DIGIT = np.zeros(256, np.uint8)
LETTER_OR_DIGIT[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
WORDS_AND_SYMBOLS = 2 - LETTER_OR_DIGIT
WORDS_AND_SYMBOLS[_BLANKS] = 0


def release_memory() -> None:
    """Give memory that was freed back to the system.

    Python workers outlive their tasks. What they keep for later use is missing to the executor beside them.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def releasing(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """A task's function over Arrow batches that gives its memory back when it has ended."""
    @functools.wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run


class Block:
    """Consecutive texts of a batch: `data` holds their bytes, text i is data[bounds[i]:bounds[i+1]]."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string array into blocks of at most `max_bytes`; a longer text is a block of its own.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield Block(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def runs(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of one non-zero class; no run crosses a text's bounds."""
    if not len(classes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.empty(len(classes) + 1, bool)
    edge[1:-1] = classes[1:] != classes[:-1]
    edge[bounds] = True
    edge[[0, -1]] = True
    full = classes != 0
    return np.flatnonzero(edge[:-1] & full), np.flatnonzero(edge[1:] & full) + 1


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def grow(cls, n: int) -> None:
        if len(cls.up) < n:
            inverse = pow(_BASE, -1, 2**64)
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes give equal hashes wherever they stand."""
    _Powers.grow(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _Powers.up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every run of `size` bytes; equal runs give equal hashes wherever they stand."""
    starts = np.arange(max(len(data) - size + 1, 0))
    return span_hashes(data, starts, starts + size)


def words(block: Block, classes: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block in order, and bounds: text i has words[bounds[i]:bounds[i+1]]."""
    data = LOWER[block.data] if lower else block.data
    starts, ends = runs(classes[data], block.bounds)
    return span_hashes(data, starts, ends), np.searchsorted(starts, block.bounds)


def grams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n consecutive words within a text, and the bounds of each text's runs."""
    count = np.maximum(np.diff(bounds) - n + 1, 0)
    gram_bounds = np.concatenate(([0], np.cumsum(count)))
    first = np.arange(gram_bounds[-1]) + np.repeat(bounds[:-1] - gram_bounds[:-1], count)
    total = np.zeros(len(first), np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[first + k]
    return mix(total), gram_bounds
