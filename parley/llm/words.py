"""Words and word shingles of whole text columns, as flat numpy arrays.

A word is a maximal run of ASCII letters, digits and non-ASCII characters,
with A-Z lower-cased. In UTF-8 every byte of a non-ASCII character is 0x80 or
above, so words are found on bytes, for a whole column at once, and each one
is named by a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
"""Texts are worked on in slices of about this size, which bounds the arrays."""

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122))
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """The words of some texts in order: hash, index of the text, first and end byte."""

    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, *texts: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in slices of about ``SLICE_BYTES`` of text; long texts stay whole."""
    if not batch.num_rows:
        return
    sizes = [pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False) for text in texts]
    ends = np.cumsum(np.sum(sizes, axis=0, dtype=np.int64))
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=0)) + 1
    edges = np.unique(np.concatenate([[0], cuts, [batch.num_rows]]))
    for start, end in zip(edges[:-1], edges[1:]):
        yield batch.slice(start, end - start)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def byte_runs(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` bytes."""
    powers = 1 << max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, powers)[: len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _powers(_INVERSE, powers)[: max(len(data) - size + 1, 0)])


def hashes_between(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end."""
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts that ``text_bytes`` gave."""
    inside = IN_WORD[data]
    filled = offsets[:-1] < offsets[1:]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[LOWER[data]] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])
    return Words(hashes, np.searchsorted(offsets, starts, "right") - 1, starts, ends)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text of each; a shorter text is one run."""
    texts, hashes = words.texts, words.hashes
    if not len(texts):
        return hashes, texts
    first = np.flatnonzero(np.diff(texts, prepend=-1))
    counts = np.diff(np.append(first, len(texts)))
    runs = np.maximum(counts - size + 1, 1)
    places = np.arange(runs.sum()) + np.repeat(first - np.cumsum(runs) + runs, runs)
    left = np.repeat(first + counts, runs) - places
    total = np.zeros(len(places), np.uint64)
    for step in range(size):
        part = hashes[np.minimum(places + step, len(hashes) - 1)]
        total = total * np.uint64(_BASE) + np.where(step < left, part, np.uint64(0))
    return mix(total), texts[places]


def chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How to step through many sequences side by side, given how many elements each has.

    Step ``t`` is at ``first[:active[t]] + t``: the longest sequences come first and end last.
    """
    order = np.argsort(-counts, kind="stable")
    lengths = counts[order]
    steps = np.arange(lengths[0] if len(lengths) else 0)
    return (np.cumsum(counts) - counts)[order], np.searchsorted(-lengths, -steps, "left")
