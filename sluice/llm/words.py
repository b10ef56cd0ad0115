"""Words of whole texts, natively and as NumPy arrays of 64-bit hashes.

A word is a longest run of characters other than space and the five ASCII
controls from tab to carriage return.  ``word_hashes`` works on the bytes of
an Arrow text column directly: it costs a few nanoseconds a byte, makes no
Python object per word and needs working memory for one block of text only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "\\x20\\x09-\\x0D"
WORD = f"[^{SEPARATORS}]+"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bytes hashed at a time; a longer single word is hashed in one larger block.
BLOCK_BYTES = 1 << 16
HASH_BASE = 0x9E3779B97F4A7C15

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: Number of each byte in a hash, as written and with A-Z in lower case.
_AS_WRITTEN = np.arange(1, 257, dtype=np.uint64)
_LOWERED = _AS_WRITTEN.copy()
_LOWERED[65:91] += np.uint64(32)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        inverse = pow(HASH_BASE, -1, 1 << 64)
        tables = []
        for base in (HASH_BASE, inverse):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of an Arrow text column; null reads as empty."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the index of each row's first word.

    Row i has the words ``hashes[first[i]:first[i + 1]]``.  Equal words have
    equal hashes in every process and on every machine.
    """
    data, offsets = text_bytes(column)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and _IS_WORD[data[end - 1]] and _IS_WORD[data[end]] and not edge[end]:
            end += 1
        block = data[at:end]
        inside = _IS_WORD[block]
        if inside.any():
            cut = inside[1:] != inside[:-1]
            cut |= edge[at + 1:end]
            cut = np.concatenate(([0], np.flatnonzero(cut) + 1, [len(block)]))
            words = inside[cut[:-1]]
            first, last = cut[:-1][words], cut[1:][words] - 1
            up, down = powers(len(block))
            terms = (_LOWERED if lower else _AS_WRITTEN).take(block)
            terms *= up[:len(block)]
            sums = np.cumsum(terms)
            hashes.append(mix((sums[last] - sums[first] + terms[first]) * down[first]))
            starts.append(first + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive word hashes."""
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    out = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(HASH_BASE) + hashes[k:k + len(out)]
    return mix(out)


def row_blocks(column: pa.Array, max_bytes: int = 1 << 23):
    """Cut the rows of a text column into runs of about ``max_bytes`` at most, one row at least."""
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, min(end, len(column))
        at = end


def row_of_each(first: np.ndarray) -> np.ndarray:
    """For each word, the row it belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
