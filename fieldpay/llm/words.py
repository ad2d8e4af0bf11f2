"""Hash the words and word windows of many texts at once, with numpy, inside tasks.

Texts come as Arrow string columns, whose bytes already lie in one buffer. A
word's hash is a polynomial of its bytes, so all words of a buffer are hashed by
a few array operations; windows are polynomials of word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed by one set of array operations; bounds the memory they take.
PIECE_BYTES = 1 << 18
#: Bytes of text that callers hold as word arrays at a time (one text at least).
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: White space that separates words: the blank and bytes 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_EXACT_BYTES = np.where(SPACE, np.uint64(0), _BYTE_VALUES)
_LOWER_BYTES = _EXACT_BYTES.copy()
_LOWER_BYTES[65:91] = _EXACT_BYTES[97:123]

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        size = max(n, PIECE_BYTES)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


class Words(NamedTuple):
    """The words of several texts, in order."""

    hashes: np.ndarray  # uint64 per word
    starts: np.ndarray  # first byte of each word in the buffer
    ends: np.ndarray  # one past its last byte
    bounds: np.ndarray  # texts + 1 positions: text t has words bounds[t] to bounds[t + 1]


def buffer_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the texts' offsets into them; a null has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch | pa.Table, column: str,
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows with at most so many bytes of text, one row at least."""
    sizes = batch.column(column).cast(pa.large_string())
    lengths = np.asarray(pa.compute.fill_null(pa.compute.binary_length(sizes), 0), np.int64)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, breaks: np.ndarray = SPACE) -> Words:
    """Words (runs without white space, or other ``breaks``) of the texts in a buffer; lower:
    with A-Z as a-z."""
    values = np.where(breaks, np.uint64(0), _LOWER_BYTES if lower else _EXACT_BYTES)
    first = np.zeros(len(data) + 1, bool)  # where a text begins
    first[offsets] = True
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        stop = min(at + PIECE_BYTES, len(data))
        while stop < len(data):  # end the piece between words
            ends_of = np.flatnonzero(breaks[data[at:stop]])
            if len(ends_of):
                stop = at + int(ends_of[-1]) + 1
                break
            stop = min(stop + PIECE_BYTES, len(data))
        piece = data[at:stop]
        word = ~breaks[piece]
        begins = word.copy()
        begins[1:] &= ~word[:-1] | first[at + 1:stop]
        start = np.flatnonzero(begins)
        if len(start):
            last = word.copy()
            last[:-1] &= ~word[1:] | first[at + 1:stop]
            terms = values[piece]
            terms *= _power(_BASE, len(piece))
            sums = np.add.reduceat(terms, start)
            sums *= _power(_INVERSE, len(piece))[start]
            hashes.append(mix(sums))
            starts.append(start + at)
            ends.append(np.flatnonzero(last) + 1 + at)
        at = stop
    joined = [np.concatenate(x) if x else np.zeros(0, kind)
              for x, kind in ((hashes, np.uint64), (starts, np.int64), (ends, np.int64))]
    return Words(*joined, np.searchsorted(joined[1], offsets))


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``width`` words that lies in one text."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, n), out=total[1:])
    runs = (total[width:] - total[:-width]) * _power(_INVERSE, n - width + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(text[:n - width + 1] == text[width - 1:])
    return mix(runs[inside]), inside


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, sorted, one text after the other, and the
    texts' bounds in them. A text of fewer words than ``width`` has one shingle of all
    its words; one without words has none."""
    hashes, first = window_hashes(words.hashes, words.bounds, width)
    counts = np.diff(words.bounds)
    text = np.searchsorted(words.bounds, first, side="right") - 1
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.array([mix(np.array([_sequence(words.hashes[words.bounds[t]:words.bounds[t + 1]])],
                                       np.uint64))[0] for t in short], np.uint64)
        hashes, text = np.concatenate([hashes, whole]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(counts) + 1))


def _sequence(hashes: np.ndarray) -> np.uint64:
    return np.sum(hashes * _power(_BASE, len(hashes)), dtype=np.uint64) + np.uint64(len(hashes))
