"""Splitting and hashing whole batches of texts with numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All hashes are 64 bits wide and the same in every
process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\t\n\x0b\x0c\r"
TO_SPACE = bytes.maketrans(SPACES, b" " * len(SPACES))
TO_LOWER_AND_SPACE = bytes(
    c + 32 if 65 <= c <= 90 else 32 if c in SPACES else c for c in range(256)
)
SLICE_BYTES = 2 << 20

U = np.uint64
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U(27))
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=U) * U(_BASE))
_powers = [np.ones(1, U), np.ones(1, U)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, U)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def rolling(buffer: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`slice_hashes` hashes any slice of ``buffer``."""
    out = np.zeros(len(buffer) + 1, U)
    np.cumsum(_BYTE_KEYS[buffer] * _power_tables(len(buffer) + 1)[0][: len(buffer)], out=out[1:])
    return out


def slice_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte slice; equal slices have equal hashes wherever they start."""
    inverse = _power_tables(len(prefix))[1]
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(U))


@dataclass
class Words:
    """The words of several texts: byte positions in ``buffer``, and where each text's words begin."""

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # word index of each text's first word, and the number of words at the end

    @property
    def owner(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return slice_hashes(rolling(self.buffer), self.starts, self.ends)


def split_words(texts: list[bytes], table: bytes = TO_LOWER_AND_SPACE) -> Words:
    """Split every text into words; a space stands before every word of ``buffer``.

    ``table`` maps bytes first; by default A-Z become lower case.
    """
    joined = b" " + b" ".join(texts) + b" "
    buffer = np.frombuffer(joined.translate(table), np.uint8)
    space = buffer == 32
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    return Words(buffer, edges[0::2], edges[1::2], np.searchsorted(edges[0::2], text_starts))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words of each text, and where each text's runs begin.

    A text with fewer words has one run, all its words; one without words has none.
    """
    h = words.hashes()
    count = np.diff(words.first)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    last = np.repeat(words.first[1:], runs)
    total = np.zeros(len(at), U)
    for k in range(width):
        inside = at + k < last
        total = mix(total * U(3) + np.where(inside, h[np.minimum(at + k, len(h) - 1)], U(k + 1)) if len(h) else total)
    return total, first


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``limit`` bytes of text (one text at least).

    Yields each slice with its texts as UTF-8; NULL texts are empty.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            part = batch.slice(start, stop - start)
            yield part, [x or b"" for x in part.column(column).cast(pa.binary()).to_pylist()]
            start = stop


def cut_text(text: bytes, table: bytes = TO_SPACE, limit: int = SLICE_BYTES) -> Iterator[bytes]:
    """Cut a text between words into pieces of about ``limit`` bytes; a longer word stays whole.

    ``table`` maps the bytes that separate words to spaces.
    """
    start = 0
    while len(text) - start > limit:
        end = start + text[start : start + limit].translate(table).rfind(b" ")
        look = start + limit
        while end < start:
            if look >= len(text):
                yield text[start:]
                return
            found = text[look : look + limit].translate(table).find(b" ")
            end = look + found if found >= 0 else -1
            look += limit
        yield text[start : end + 1]
        start = end + 1
    yield text[start:]


def text_pieces(
    batches: Iterable[pa.RecordBatch], table: bytes = TO_SPACE, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Iterable[list[bytes]], Iterable[np.ndarray]]]:
    """Like :func:`text_slices`, but a text beyond ``limit`` comes in pieces, cut between words.

    Yields each slice, the lists of texts or pieces to work through one after
    the other, and for each list the rows of the slice its members belong to.
    """
    for part, texts in text_slices(batches, column, limit):
        if len(texts) == 1 and len(texts[0]) > limit:
            yield part, ([piece] for piece in cut_text(texts[0], table, limit)), repeat(np.zeros(1, np.int64))
        else:
            yield part, [texts], [np.arange(len(texts))]


def grouped_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each i, also where that is empty."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def take_slices(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte slices of ``buffer`` as an Arrow binary array."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(buffer[at])]
    )


def joined_words(words: pa.Array) -> Words:
    """Distinct words given as an Arrow binary array, laid out like those of :func:`split_words`."""
    return split_words([b" ".join(words.to_pylist())], TO_SPACE)
