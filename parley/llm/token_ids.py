"""Token ids of whole text columns, found word by word.

Tokenizers split a text at white space before they merge anything, so a text's
ids are those of its words in a row. Only words that a worker hasn't met yet go
through the tokenizer's library; the others are looked up. Words and ids lie in
flat arrays.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parley.llm.words import text_bytes

KNOWN_WORDS = 1_000_000
"""Words whose ids a worker remembers; it then starts anew."""

_BYTES = np.arange(256)
_WHITE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_ENDS_WIDE_SPACE = np.isin(_BYTES, [0xC2, 0x9A, 0x80, 0x81])
"""Bytes that stand before the last byte of every white space character beyond ASCII."""


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, ``counts`` long, in one array."""
    before = np.cumsum(counts) - counts
    return values[np.arange(counts.sum()) + np.repeat(starts - before, counts)]


def binary_array(data: np.ndarray, edges: np.ndarray) -> pa.LargeBinaryArray:
    """The byte strings between neighbouring ``edges`` of ``data``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])


class WordIds:
    """Ids of words, looked up or given by ``encode``, which takes a list of words."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]) -> None:
        self.encode = encode
        self.known: dict[bytes, int] = {}
        self.ids, self.edges = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def of(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and how many each has."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known, self.ids, self.edges = {}, self.ids[:0], self.edges[:1]
        new = [word for word in distinct if word not in self.known]
        if new:
            found = [np.array(ids, np.int32) for ids in self.encode([word.decode() for word in new])]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, *found])
            self.edges = np.append(self.edges, self.edges[-1] + np.cumsum([len(ids) for ids in found]))
        places = np.array([self.known[word] for word in distinct], np.int64)[coded.indices.to_numpy()]
        counts = self.edges[places + 1] - self.edges[places]
        return gather(self.ids, self.edges[places], counts), counts


@lru_cache(maxsize=4)
def library_words(path: str, plain_specials: bool = False) -> WordIds:
    """Word ids by a ``tokenizers`` file; ``plain_specials`` reads the names of special tokens as text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    return WordIds(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def blank_words(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The runs without ASCII white space of each text, and the number of each text's first one, closed by their total."""
    data, offsets = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n"))
    white = _WHITE[data]
    starts = np.flatnonzero(~white & np.append(True, white[:-1])[: len(white)])
    ends = np.flatnonzero(white & np.append(False, ~white[:-1])[: len(white)])
    words = gather(data, starts, ends - starts)
    return binary_array(words, np.append(0, np.cumsum(ends - starts))), np.searchsorted(starts, offsets)


def spaced_words(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Each text with a space before it, cut before every space that follows other than white space.

    Nothing is left out. Gives the parts and the number of each text's first one, closed by their total.
    """
    data, offsets = text_bytes(pc.binary_join_element_wise("", pc.fill_null(texts, ""), " "))
    after_word = np.zeros(len(data), bool)
    after_word[1:] = ~_WHITE[data[:-1]]
    after_word[2:] &= (data[1:-1] < 128) | ~_ENDS_WIDE_SPACE[data[:-2]]
    cut = (data == 32) & after_word
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    return binary_array(data, np.append(starts, len(data))), np.searchsorted(starts, offsets)
