"""Word hashes of whole Arrow text columns, computed on the UTF-8 bytes with numpy.

A word is a run of word bytes; every byte above 0x7F belongs to a word, so no character is cut.
Words are told apart by 64-bit hashes of their bytes (A-Z lower-cased), which makes counting,
shingling and phrase search plain array work. Documents are processed in slices of bounded size,
so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_DOCS = 4095

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


_STEP = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(_inverse(0xD1342543DE82EF95))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def _class_table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)])


#: Digits, letters and every non-ASCII character.
LETTERS_AND_DIGITS = _class_table(lambda b: chr(b).isalnum() if b < 128 else True)
#: Everything but ASCII white space.
NON_SPACE = _class_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)
_BYTE_CODES = mix(_LOWER + np.uint64(1))


@dataclass
class Words:
    """Words of some documents: word i has `hashes[i]` and belongs to document `doc[i]`.

    `starts[d]` to `starts[d + 1]` are the words of document d of the slice; `first` is the row of
    document 0 in the batch.
    """

    first: int
    hashes: np.ndarray
    starts: np.ndarray

    @property
    def docs(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(self.docs), self.counts)


def text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES, slice_docs: int = SLICE_DOCS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive documents; null texts are empty.

    A slice holds at most slice_docs documents and, unless one text is longer, slice_bytes bytes.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        end = min(max(end, row + 1), row + slice_docs, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hashed_words(
    column: pa.Array,
    word_bytes: np.ndarray = LETTERS_AND_DIGITS,
    slice_bytes: int = SLICE_BYTES,
    slice_docs: int = SLICE_DOCS,
    start_bytes: int | None = None,
) -> Iterator[Words]:
    """The words of every text, in order, slice by slice; with start_bytes, only so much of each word's start counts."""
    for first, data, offsets in text_slices(column, slice_bytes, slice_docs):
        n = len(data)
        inside = np.zeros(n + 1, bool)
        inside[:n] = word_bytes[data]
        before = np.zeros(n + 1, bool)
        before[1:] = inside[:n]
        before[offsets] = False  # a text never continues the word of the one before it
        begin = np.flatnonzero(inside & ~before)
        after = inside.copy()
        after[offsets] = False
        end = np.flatnonzero(inside[:n] & ~after[1:]) + 1
        if start_bytes is not None:
            end = np.minimum(end, begin + start_bytes)
        powers = np.full(n + 1, _STEP)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:n], out=sums[1:])
        # (sum of code * step^position) / step^begin: the same for the same word anywhere
        back = np.full(n + 1, _BACK)
        back[0] = 1
        np.multiply.accumulate(back, out=back)
        hashes = mix((sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64))
        yield Words(first, hashes, np.searchsorted(begin, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, starts) of every run of `size` words in each document, in order.

    A document with fewer words, but not none, is one run.
    """
    counts = words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], runs)
    at = np.repeat(words.starts[:-1], runs) + place
    last = np.repeat(words.starts[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for step in range(size):
        here = at + step
        held = here < last
        term = np.where(held, words.hashes[np.minimum(here, len(words.hashes) - 1)], np.uint64(0)) if len(at) else out
        out = (out + term) * _STEP + np.uint64(step + 1)
    return mix(out), starts
