"""Words of whole text columns, found and hashed with array operations.

A word's 64-bit hash is a polynomial over its bytes, read off running sums, so no
Python code runs per word. ASCII capitals count as lower case.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words of consecutive texts: ``first[i]`` to ``first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def byte_classes(separators: Iterator[int]) -> np.ndarray:
    """True for each byte value that belongs to words."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


BLANKS = [0x20, *range(0x09, 0x0E)]
#: Everything between blanks is a word.
BLANK_SEPARATED = byte_classes(BLANKS)
#: Only ASCII letters and digits, and all other characters beyond ASCII.
ALPHANUMERIC = byte_classes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@functools.cache
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        table = np.full(size + 1, base, dtype=np.uint64)
        table[0] = 1
        out.append(np.multiply.accumulate(table))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; nulls count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    every = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return every[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``CHUNK_BYTES`` of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def hash_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = BLANK_SEPARATED) -> Words:
    """Find and hash the words of texts that lie one after another in ``data``."""
    is_word = inside[data]
    starts = is_word.copy()
    starts[1:] &= ~is_word[:-1]
    ends = is_word.copy()
    ends[:-1] &= ~is_word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words never cross from one text to the next
    starts[edges] = is_word[edges]
    ends[edges - 1] = is_word[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power, inverse = _powers(max(CHUNK_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words for each text, sorted, and where each text's begin.

    A text of fewer words has one shingle, its whole sequence; a text without words has none.
    """
    n = len(words.hashes)
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        # words beyond the end of a text are left out, which only shorter texts notice
        here = np.flatnonzero(text[i:] == text[: max(n - i, 0)]) if i else slice(None)
        total[here] = (total[here] + words.hashes[i:][here]) * _BASE if i else words.hashes * _BASE
    place = np.arange(n) - np.repeat(words.first[:-1], counts)
    full = place <= np.maximum(np.repeat(counts, counts) - size, 0)
    text, total = text[full], mix(total[full])
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.ones(len(total), dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    text, total = text[new], total[new]
    return total, np.searchsorted(text, np.arange(len(counts) + 1))
