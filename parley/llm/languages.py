"""Language spans of mixed-language texts.

The script of a word narrows the languages it can belong to. Each of them scores
the word by its letter triples, and Viterbi finds the best labels for all words of a
text, where every change of language costs a penalty. Neighbouring words with
one label make a span; the text's language is the one with the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.words import IN_WORD, LOWER, chains, find_words, slices, text_bytes

TEXTS_PER_LANGUAGE = 1000
"""Texts that a language is learned from at most."""
SWITCH_PENALTY = 12.0
UNDETERMINED = "und"
BUCKETS = 1 << 15
SLICES = 4
_OUTSIDE = 60.0

_CODES = np.arange(256)
_LETTER = np.where(IN_WORD & ~((_CODES >= 48) & (_CODES <= 57)), LOWER, 0).astype(np.uint32)
# First bytes in UTF-8 of scripts that share no letters: Greek, Cyrillic, Hebrew and Arabic, South Asian and Thai,
# kana, Han, Hangul. All else is Latin.
_SCRIPTS = np.zeros(256, np.uint8)
for _number, (_low, _high) in enumerate(
    [(0xCD, 0xCF), (0xD0, 0xD4), (0xD6, 0xDF), (0xE0, 0xE0), (0xE3, 0xE3), (0xE4, 0xE9), (0xEA, 0xED)], 1
):
    _SCRIPTS[_low : _high + 1] = _number
SCRIPTS = 8


class Languages(NamedTuple):
    """Names, log frequency of each letter triple by language, and which scripts each language uses."""

    names: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _triples(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A bucket for the letter at each byte and its neighbours; words begin and end with a gap."""
    letters = _LETTER[data]
    before, after = np.zeros_like(letters), np.zeros_like(letters)
    before[1:], after[:-1] = letters[:-1], letters[1:]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = 0
    after[offsets[1:][filled] - 1] = 0
    return ((letters + (before << np.uint32(8)) + (after << np.uint32(16))) * np.uint32(2654435761)) >> np.uint32(17)


def _reduce(ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``ufunc`` over the values of each word."""
    if not len(starts):
        return values[:0]
    padded = np.concatenate([values, np.zeros_like(values[:1])])
    return ufunc.reduceat(padded, np.stack([starts, ends], axis=1).ravel())[::2]


def word_scores(known: Languages, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text: text, first byte and end byte in it, letters, and score by language."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    letters = _reduce(np.add, (_LETTER[data] > 0).astype(np.int32), words.starts, words.ends)
    scores = _reduce(np.add, known.scores[_triples(data, offsets)], words.starts, words.ends)
    scripts = _reduce(np.maximum, _SCRIPTS[data], words.starts, words.ends)
    possible = known.scripts[scripts]
    scores = np.where(possible | ~possible.any(axis=1, keepdims=True), scores, scores - _OUTSIDE)
    base = offsets[words.texts]
    return words.texts, words.starts - base, words.ends - base, letters, np.where(letters[:, None] > 0, scores, 0)


def best_labels(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word, by Viterbi over each text."""
    first, active = chains(counts)
    best = np.zeros(len(scores), np.int16)
    changed = np.zeros(scores.shape, bool)
    total = np.zeros((len(first), scores.shape[1]))
    for t, n in enumerate(active):
        at = first[:n] + t
        now = total[:n]
        if t:
            top = now.argmax(axis=1)
            switched = now[np.arange(n), top][:, None] - penalty
            best[at], changed[at] = top, switched > now
            now = np.maximum(now, switched)
        now = now + scores[at]
        total[:n] = now - now.max(axis=1, keepdims=True)
    labels = np.zeros(len(scores), np.int16)
    state = total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        labels[at] = state[:n]
        state[:n] = np.where(changed[at, state[:n]], best[at], state[:n])
    return labels


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    triples: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            names = part.column("lang").to_pylist()
            data, offsets = text_bytes(part.column("text"))
            buckets, inside = _triples(data, offsets), _LETTER[data] > 0
            for name, start, end in zip(names, offsets[:-1], offsets[1:]):
                own = inside[start:end]
                seen = np.bincount(buckets[start:end][own], minlength=BUCKETS)
                triples[name] = triples.get(name, 0) + seen
                kinds = np.bincount(_SCRIPTS[data[start:end][own]], minlength=SCRIPTS)
                scripts[name] = scripts.get(name, 0) + kinds
    if triples:
        values = [[x[name].astype(np.int64).tobytes() for name in triples] for x in (triples, scripts)]
        yield pa.RecordBatch.from_arrays([pa.array(list(triples)), *(pa.array(v, pa.binary()) for v in values)], ["lang", "triples", "scripts"])


def learn_languages(
    documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", most: int = TEXTS_PER_LANGUAGE
) -> Languages:
    """The model for ``label_languages`` from labelled texts.

    Each language is learned from ``most`` texts at most, those of the smallest key hash. Rows without key, text or label are left out.
    """
    labelled = documents.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        labelled.select("id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("id", "lang").distinct()
    )
    rows = labelled.join(F.broadcast(chosen), ["id", "lang"]).select("text", "lang").repartition(8)
    triples: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for row in rows.mapInArrow(_count, "lang string, triples binary, scripts binary").collect():
        triples[row.lang] = triples.get(row.lang, 0) + np.frombuffer(row.triples, np.int64)
        scripts[row.lang] = scripts.get(row.lang, 0) + np.frombuffer(row.scripts, np.int64)
    names = sorted(triples)
    if not names:
        return Languages([], np.zeros((BUCKETS, 0), np.float32), np.zeros((SCRIPTS, 0), bool))
    counts = np.stack([triples[name] for name in names], axis=1) + 0.1
    used = np.stack([scripts[name] for name in names], axis=1)
    scores = np.log(counts / counts.sum(axis=0)) + np.log(BUCKETS)
    return Languages(names, scores.astype(np.float32), used >= 0.05 * np.maximum(used.sum(axis=0), 1))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Slices of the batches, a few at a time: long texts are labelled side by side, in bounded memory."""
    for batch in batches:
        parts = list(slices(batch, "text"))
        for start in range(0, len(parts), SLICES):
            yield parts[start : start + SLICES]


def _label(batches: Iterator[pa.RecordBatch], known: Languages, penalty: float) -> Iterator[pa.RecordBatch]:
    fields = [pa.field("start", pa.int32()), pa.field("end", pa.int32()), pa.field("lang", pa.string())]
    names = pa.array(known.names)
    for parts in _parts(batches):
        found, before = [], 0
        for part in parts:
            texts, *rest = word_scores(known, part.column("text"))
            found.append((texts + before, *rest))
            before += part.num_rows
        texts, starts, ends, letters, scores = (np.concatenate(x) for x in zip(*found))
        del found
        labels = best_labels(scores, np.bincount(texts, minlength=before), penalty)
        shares = np.bincount(texts * len(known.names) + labels, letters, before * len(known.names)).reshape(before, -1)
        cuts = np.flatnonzero((np.diff(texts, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
        last = np.append(cuts[1:], len(texts)) - 1 if len(cuts) else cuts
        spans = pa.StructArray.from_arrays(
            [pa.array(starts[cuts], pa.int32()), pa.array(ends[last], pa.int32()), names.take(pa.array(labels[cuts]))], fields=fields
        )
        edges = pa.array(np.searchsorted(texts[cuts], np.arange(before + 1)), pa.int32())
        total = np.maximum(shares.sum(axis=1), 1)
        rows = pa.Table.from_batches(parts).combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [
                *(rows.column(name).combine_chunks() for name in ("id", "lettered")),
                names.take(pa.array(shares.argmax(axis=1))),
                pa.array(shares.max(axis=1) / total),
                pa.ListArray.from_arrays(edges, spans),
            ],
            ["id", "lettered", "lang", "score", "spans"],
        )


def label_languages(
    documents: DataFrame, known: Languages, key: str = "doc_id", text: str = "text", penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Language of every whole text: the key, ``lang_pred``, ``score`` and ``spans`` (start and end byte, language).

    ``score`` is the share of letters in ``lang_pred``. Texts that are null or have no letter are ``und`` with a score of 0 and no
    spans, and so are all texts if no language is known. Ties go to the first language by name. Repeated rows are
    labelled alike; other columns are ignored.
    """
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), lettered.alias("lettered"))
    spans = "array<struct<start: int, end: int, lang: string>>"
    if known.names:
        schema = f"id {rows.schema['id'].dataType.simpleString()}, lettered boolean, lang string, score double, spans {spans}"
        rows = rows.mapInArrow(partial(_label, known=known, penalty=penalty), schema)
    else:
        rows = rows.select("id", F.lit(False).alias("lettered"), F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.expr(f"cast(array() as {spans})").alias("spans"))
    return rows.select(
        F.col("id").alias(key),
        F.when(F.col("lettered"), F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
        F.when(F.col("lettered"), F.col("spans")).otherwise(F.expr(f"cast(array() as {spans})")).alias("spans"),
    )
