"""Whole-column text work in numpy: words and their hashes straight from UTF-8 bytes.

Text columns reach a task as Arrow arrays. These helpers walk such a column in
blocks of a few megabytes, so a task's memory does not follow its partition
size, and never build a Python string per word. A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class TextBlock(NamedTuple):
    """Consecutive texts of a column: rows ``first`` to ``last``, their bytes, and where each text begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: byte ranges, and for each text the index of its first word (one more entry at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Blocks of at most ``block_bytes`` bytes, or of one text if that is longer."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(column))
        yield TextBlock(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def byte_class(characters: str, inverted: bool = False) -> np.ndarray:
    """A table of 256 flags that is true for the ASCII characters listed, or for all other bytes."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return ~table if inverted else table


def lower_ascii() -> np.ndarray:
    """A byte table that maps A-Z to a-z and leaves every other byte alone."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def find_words(block: TextBlock, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes whose flag in ``is_word`` is true; runs end where a text ends."""
    flags = is_word[block.data]
    cuts = block.offsets[1:-1]
    cuts = cuts[cuts < len(flags)]
    before = np.zeros(len(flags), bool)
    before[1:] = flags[:-1]
    before[cuts] = False
    starts = np.flatnonzero(flags & ~before)
    after = np.zeros(len(flags), bool)
    after[:-1] = flags[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(flags & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20250301).integers(1, _MASK, 256, np.uint64, endpoint=True)


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, kept for the next block."""
    if len(_powers[0]) < size:
        size = max(size, BLOCK_BYTES + 1)
        for slot, base in enumerate((_ODD, pow(_ODD, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[slot] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`hash_ranges` takes the hash of any byte range."""
    powers, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * powers[: len(data)], out=sums[1:])
    return sums


def hash_ranges(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges; equal bytes have equal hashes in every block and task."""
    _, inverse = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def hash_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a text, and where each text's windows begin.

    A text of fewer words, but not none, has one window of all its words.
    """
    counts = np.diff(first)
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], windows)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    short = np.repeat(np.minimum(counts, size), windows)
    for step in range(size):
        total = total * np.uint64(_ODD) + np.where(step < short, padded[at + step], np.uint64(0))
    return mix(total), begins


def split_rows(batch: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
    """The rows of ``batch`` that ``block`` covers."""
    return batch.slice(block.first, block.last - block.first)
