"""Token counts under a byte-fallback BPE vocabulary, by rank-synchronous merging.

Texts are cut into pre-tokens: blanks and the word that follows them. No piece
of such a vocabulary runs past a word's end, so a text has as many tokens as
its pre-tokens have. The distinct pre-tokens of a batch lie side by side in
one flat array of symbols; in every round each pre-token merges its pair of
the lowest rank, all at the same time, until none has a pair left. The symbols
that remain are its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.words import slices, text_bytes

BLANK = "▁"
NEVER = np.iinfo(np.int32).max
KNOWN_WORDS = 1_000_000
"""Pre-tokens whose counts a task remembers; it then starts anew."""


class Merges:
    """The merge table of a sentencepiece BPE model."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [
            i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        ids = {model.id_to_piece(i): i for i in plain}
        if any(BLANK in piece.lstrip(BLANK) for piece in ids):
            raise ValueError("pieces that run past a word's end aren't supported")
        self.size = size
        self.symbols = np.full(0x110000, -1, np.int32)
        scores = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        pairs = []
        for piece, merged in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = merged
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left * size + right, scores[model.get_score(merged)], merged))
        keys, ranks, merged = np.array(sorted(pairs), np.int64).T
        self.keys, self.ranks, self.merged = keys, ranks.astype(np.int32), merged.astype(np.int32)
        lowest = np.full(size, NEVER, np.int32)
        np.minimum.at(lowest, keys // size, self.ranks)
        np.minimum.at(lowest, keys % size, self.ranks)
        # Where a merged piece can at once merge on before others of its rank, one pair goes at a time.
        self.single = lowest[self.merged] <= self.ranks

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the table, or -1."""
        keys = left.astype(np.int64) * self.size + right
        places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[places] == keys) & (left >= 0) & (right >= 0), places, -1)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each pre-token; blanks are spaces. A character without a piece counts a token per byte."""
        text = b"".join(words).decode("utf-8")
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        lengths = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(words), np.uint8)
        chars = np.append(0, np.cumsum((raw & 0xC0) != 0x80))[np.append(0, np.cumsum(lengths))]
        word = np.repeat(np.arange(len(words)), np.diff(chars))
        symbols = self.symbols[np.where(codes == 32, ord(BLANK), codes)]
        weight = np.where(symbols >= 0, 1, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
        totals = np.bincount(word, weight, len(words)).astype(np.int64)
        pair = self._pairs(symbols, word)
        while len(symbols):
            rank = np.where(pair >= 0, self.ranks[pair], NEVER)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            open_ = best < NEVER
            if not open_.all():
                symbols, word, pair, rank, best = (x[open_] for x in (symbols, word, pair, rank, best))
                if not len(symbols):
                    break
            places = np.flatnonzero(rank == best)
            # Of overlapping pairs every second one goes, from the left.
            run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            even = (np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))) % 2 == 0
            first = np.diff(word[places], prepend=-1) != 0
            one = np.repeat(self.single[pair[places[first]]], np.diff(np.append(np.flatnonzero(first), len(places))))
            places = places[even & (first | ~one)]
            np.subtract.at(totals, word[places], 1)
            symbols[places] = self.merged[pair[places]]
            stay = np.ones(len(symbols), bool)
            stay[places + 1] = False
            moved = places - np.arange(len(places))
            symbols, word, pair = symbols[stay], word[stay], pair[stay]
            for at in (moved, moved[moved > 0] - 1):
                after = np.minimum(at + 1, len(symbols) - 1)
                pair[at] = np.where((word[at] == word[after]) & (after > at), self.find(symbols[at], symbols[after]), -1)
        return totals

    def _pairs(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        pair = np.full(len(symbols), -1, np.int64)
        pair[:-1] = np.where(word[:-1] == word[1:], self.find(symbols[:-1], symbols[1:]), -1)
        return pair


merges = lru_cache(maxsize=2)(Merges)


def text_tokens(table: Merges, texts: pa.Array, known: dict[bytes, int]) -> np.ndarray:
    """Tokens of each text; ``known`` holds counts of pre-tokens met before and gets new ones."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), BLANK, " ")
    filled = pc.greater(pc.binary_length(texts), 0)
    data, offsets = text_bytes(pc.if_else(filled, pc.binary_join_element_wise(" ", texts, ""), ""))
    if not len(data):
        return np.zeros(len(texts), np.int64)
    blank = data == 32
    begins = blank.copy()
    begins[1:] &= ~blank[:-1]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    distinct = words.dictionary.to_pylist()
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = [w for w in distinct if w not in known]
    if new:
        known.update(zip(new, table.count(new).tolist()))
    counts = np.array([known[w] for w in distinct], np.int64)[words.indices.to_numpy()]
    return np.diff(np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)])


def _count(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    table, known = merges(SparkFiles.get(name)), {}
    for batch in batches:
        for part in slices(batch, "text"):
            tokens = text_tokens(table, part.column("text"), known)
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("n_bytes"), pa.array(tokens)], ["id", "n_bytes", "n_tokens"])


def token_counts(
    documents: DataFrame, model: str, key: str = "doc_id", text: str = "text", limit: int = 4096
) -> DataFrame:
    """Tokens of every whole text under the sentencepiece BPE model at path ``model``.

    One row per row of ``documents``: the key, ``n_bytes`` (UTF-8), ``n_tokens``
    without begin or end tokens, and ``over_limit``. Null and empty texts have
    none; repeated rows are counted alike; other columns are ignored. The model
    file goes to the executors with the job.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(model)
    rows = documents.select(
        F.col(key).alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    counted = rows.mapInArrow(partial(_count, name=model.rpartition("/")[2]), schema)
    return counted.select(F.col("id").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
