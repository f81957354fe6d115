"""Near-duplicate classes by BagMinHash signatures of word-shingle multisets.

A text is the multiset of its runs of five words. A shingle that occurs ``w``
times covers the weight interval (0, w], cut at the powers of two. Each piece
of the interval owns a Poisson process over time, seeded by the shingle, whose
points carry a register and a weight level; a register keeps the earliest
point at a level that the text reaches. Two texts agree in a register with the
probability of their weighted Jaccard similarity. The processes run only until
every register is filled, so a signature costs little more than reading the text.

Texts that agree in a whole band of registers share a bucket. Two cheap steps join most of the
texts of a bucket, and a third one finds every link between the classes that they leave:

1. All its texts are compared with its head, the text that shares most buckets with others,
   and so with the original of a group of edited copies.
2. A text that is no match for the head can still match another one of the bucket, but
   not without sharing a shingle that the head lacks, unless that one is much shorter. So texts that share
   such a shingle are compared with one text that has it.
3. Where a bucket still holds several classes, its texts are joined on their rarest shingles. Two texts
   can only be similar enough if they share one of these, at a place that leaves room for the overlap they
   need. All such pairs of different classes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.words import find_words, mix, shingles, slices, text_bytes
from parley.operators.graph import connected_components
from parley.session import shared_dir

WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
COUNT_BITS = 22
_STEP = np.uint64(0xD1342543DE82EF95)
_HASH_BITS = np.uint64(44)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def multisets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text, 44-bit hash and count, sorted."""
    hashes, texts = shingles(find_words(*text_bytes(column)), size)
    keys = (texts.astype(np.uint64) << _HASH_BITS) | (hashes >> (np.uint64(64) - _HASH_BITS))
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=_EMPTY) != 0)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> _HASH_BITS).astype(np.int64), keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), counts


def signatures(texts: np.ndarray, hashes: np.ndarray, counts: np.ndarray, total: int, registers: int) -> np.ndarray:
    """One row of ``registers`` 32-bit values for each of ``total`` texts; a text without shingles has none set."""
    seeds, rates, lows, owner, weight = [mix(hashes)], [np.ones(len(hashes))], [np.zeros(len(hashes))], [texts], [counts]
    low = 1
    while (heavy := counts > low).any():
        seeds.append(mix(hashes[heavy] ^ mix(np.array([low], np.uint64))))
        rates.append(np.full(heavy.sum(), float(low)))
        lows.append(np.full(heavy.sum(), float(low)))
        owner.append(texts[heavy])
        weight.append(counts[heavy])
        low *= 2
    seeds, rates, lows, owner, weight = (np.concatenate(x) for x in (seeds, rates, lows, owner, weight))
    filled = np.full(total * registers, _EMPTY)
    sizes = np.bincount(texts, counts, total)
    until = registers * (np.log(registers) + 3) / np.maximum(sizes, 1)
    while len(seeds):
        state, rate, base, text, reach = seeds, rates, lows, owner, weight
        time = np.zeros(len(state))
        while len(state):
            state = mix(state + _STEP)
            time = time - np.log1p((state >> np.uint64(11)) * -(2.0**-53)) / rate
            on = time <= until[text]
            state, time, rate, base, text, reach = (x[on] for x in (state, time, rate, base, text, reach))
            mark = mix(state ^ _STEP)
            level = base + rate * ((mark & np.uint64(0xFFFFFFFF)) * 2.0**-32)
            ok = level < reach
            place = text * registers + ((mark >> np.uint64(32)) % np.uint64(registers)).astype(np.int64)
            value = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (mark >> np.uint64(32))
            np.minimum.at(filled, place[ok], value[ok])
        # A text with an empty register runs again, for twice the time.
        short = (filled.reshape(total, registers) == _EMPTY).any(axis=1)[owner]
        seeds, rates, lows, owner, weight = (x[short] for x in (seeds, rates, lows, owner, weight))
        until = until * 2
    return (filled & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(total, registers)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    parts = signature.reshape(len(signature), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, parts.shape[:2])
    for row in range(rows):
        keys = mix(keys + parts[:, :, row])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            total = part.num_rows
            texts, hashes, counts = multisets(part.column("text"), size)
            keys = band_keys(signatures(texts, hashes, counts, total, bands * rows), bands, rows)
            filled = np.bincount(texts, minlength=total) > 0
            sums = [np.zeros(total, np.uint64), np.zeros(total, np.uint64)]
            for number, into in enumerate(sums):  # equal multisets have equal sums
                np.add.at(into, texts, mix(hashes + np.uint64(number)) * counts.astype(np.uint64))
            offsets = pa.array(np.append(0, np.cumsum(filled)) * bands, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(x.view(np.int64)) for x in sums), pa.ListArray.from_arrays(offsets, pa.array(keys[filled].ravel()))],
                ["id", "sum_1", "sum_2", "bands"],
            )


def near_marks(documents: DataFrame, text: str = "text", size: int = WORDS, bands: int = 12, rows: int = 3) -> DataFrame:
    """``documents`` without their text, with ``marks``, of which near copies share at least one.

    At a similarity of 0.8 all of 12 bands of 3 registers differ in one of 5,000 pairs. Unlike texts may share a mark too. A text without words has none.
    """
    others = [name for name in documents.columns if name != text]
    rows_ = documents.select(F.struct(*others).alias("id"), F.col(text).alias("text"))
    schema = f"id {rows_.schema['id'].dataType.simpleString()}, sum_1 long, sum_2 long, bands array<long>"
    return rows_.mapInArrow(partial(_sign, size=size, bands=bands, rows=rows), schema).select("id.*", F.col("bands").alias("marks"))


class Comparison(NamedTuple):
    """Weighted Jaccard similarity of pairs of texts, and the shingles that the first text has more often: pair and hash."""

    similarity: np.ndarray
    pairs: np.ndarray
    own: np.ndarray


def compare(left: pa.Array, right: pa.Array, size: int = WORDS) -> Comparison:
    """Compare the texts of two columns row by row; the similarity is 0 if either has no word."""
    sides = [multisets(column, size) for column in (left, right)]
    keys = [(texts.astype(np.uint64) << _HASH_BITS) | hashes for texts, hashes, _ in sides]
    _, a, b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    texts, hashes, counts = sides[0]
    shared = np.bincount(texts[a], np.minimum(counts[a], sides[1][2][b]), len(left))
    total = sum(np.bincount(t, c, len(left)) for t, _, c in sides)
    more = np.ones(len(texts), bool)
    more[a] = counts[a] > sides[1][2][b]
    return Comparison(shared / np.maximum(total - shared, 1), texts[more], hashes[more])


def _compare(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_a", "text_b"):
            found = compare(part.column("text_a"), part.column("text_b"), size)
            edges = pa.array(np.searchsorted(found.pairs, np.arange(part.num_rows + 1)), pa.int32())
            own = pa.ListArray.from_arrays(edges, pa.array(found.own.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("a"), part.column("b"), pa.array(found.similarity), own], ["a", "b", "similarity", "own"]
            )


def elements(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle multisets of some texts as plain sets: text and hash, with a hash of its own for each repetition."""
    texts, hashes, counts = multisets(column, size)
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(texts, counts), mix(np.repeat(hashes, counts) | (copy.astype(np.uint64) << _HASH_BITS))


def _count(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How many elements of each slice begin with the same ``COUNT_BITS`` bits."""
    for batch in batches:
        for part in slices(batch, "text"):
            slots, counts = np.unique(elements(part.column("text"), size)[1] >> np.uint64(64 - COUNT_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(counts)], ["slot", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], size: int, threshold: float, counts: Broadcast) -> Iterator[pa.RecordBatch]:
    """The rarest elements of each text, of which a similar text must have one, and their places in order of rarity."""
    for batch in batches:
        for part in slices(batch, "text"):
            texts, hashes = elements(part.column("text"), size)
            common = counts.value[hashes >> np.uint64(64 - COUNT_BITS)]
            order = np.lexsort((hashes, common, texts))
            sizes = np.bincount(texts, minlength=part.num_rows)
            places = np.arange(len(texts)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            # An element that no other text has brings no pair.
            on = (places <= (1 - threshold) * sizes[texts] + 1e-6) & (common[order] > 1)
            owner = pa.array(texts[on])
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(owner), part.column("class").take(owner), pa.array(hashes[order][on].view(np.int64)),
                 pa.array(places[on]), pa.array(sizes[texts[on]])],
                ["id", "class", "element", "place", "size"],
            )


def _similar_pairs(texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """All pairs (a, b) of ``texts`` (id, class, text) of different classes that can reach ``threshold``."""
    counted = texts.mapInArrow(partial(_count, size=size), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    rarest = texts.mapInArrow(
        partial(_rarest, size=size, threshold=threshold, counts=texts.sparkSession.sparkContext.broadcast(counts)),
        "id long, class long, element long, place long, size long",
    ).checkpoint()
    mixed = rarest.groupBy("element").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rarest = rarest.join(mixed.select("element"), "element", "left_semi")
    a, b = rarest.alias("a"), rarest.alias("b")
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    enough = most >= (F.col("a.size") + F.col("b.size")) * (threshold / (1 + threshold)) - 1e-6
    pairs = a.join(b, (F.col("a.element") == F.col("b.element")) & (F.col("a.class") < F.col("b.class")) & enough)
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    size: int = WORDS,
    threshold: float = SIMILARITY,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """The near-duplicate class of every document.

    One row per row of ``documents``: the key, ``class_id`` (smallest key of
    the class), ``class_size`` (rows) and ``kept`` (the document that stands for its
    class). Documents belong together if a chain of links joins them; a link is
    a weighted Jaccard similarity of ``threshold`` or more between their
    multisets of ``size``-word runs. A shorter text is one run; a text without
    any word is a class of its own. Two linked texts share no band, and so are
    missed, with a probability of ``(1 - threshold**rows)**bands`` at most:
    0.00005 by default.

    A null key has a null class and is kept. Rows that repeat a key are one document:
    they get one class and are kept or not alike. Other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    rows_in = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = "id long, sum_1 long, sum_2 long, bands array<long>"
    signed = rows_in.mapInArrow(partial(_sign, size=size, bands=bands, rows=rows), schema).checkpoint()
    named = signed.where(F.col("id").isNotNull() & (F.size("bands") > 0))
    copies = named.groupBy("sum_1", "sum_2").agg(F.min("id").alias("first"))
    members = named.join(copies, ["sum_1", "sum_2"]).select("id", "first", "bands")
    buckets = members.where("id = first").select("id", F.explode("bands").alias("band"))
    full = buckets.join(buckets.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1"), "band").checkpoint()
    rank = full.groupBy("id").agg(F.struct(F.sum("texts").alias("met"), (-F.col("id")).alias("id")).alias("rank"))
    heads = full.join(rank, "id").groupBy("band").agg((-F.max("rank")["id"]).alias("head"))
    to_heads = full.join(heads, "band").where("id != head").select(F.col("id").alias("a"), F.col("head").alias("b")).distinct()
    texts = rows_in.join(rank.select("id"), "id", "left_semi").groupBy("id").agg(F.max("text").alias("text")).checkpoint()

    def compared(pairs: DataFrame) -> DataFrame:
        with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        with_b = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        found = with_b.select("a", "b", "text_a", "text_b").mapInArrow(
            partial(_compare, size=size), "a long, b long, similarity double, own array<long>"
        )
        return found.withColumn("near", F.col("similarity") >= threshold)

    first = compared(to_heads).checkpoint()
    sharing = first.select("a", F.col("b").alias("head"), "near", F.explode("own").alias("shingle"))
    # One text without a match for each shingle that the head lacks, another one for each shingle.
    order = F.struct(F.xxhash64("a", "shingle").alias("order"), F.col("a").alias("lead"))
    leads = (
        sharing.groupBy("head", "shingle")
        .agg(F.min(F.when(~F.col("near"), order)).alias("lead"), F.count("*").alias("texts"))
        .where("lead is not null and texts > 1")
        .select("head", "shingle", F.col("lead.lead").alias("b"))
    )
    second = compared(sharing.join(leads, ["head", "shingle"]).where("a != b").select("a", "b").distinct())
    links = (
        first.where("near").select("a", "b")
        .unionAll(second.where("near").select("a", "b"))
        .unionAll(members.where("id != first").select("id", "first"))
    )

    def classes(links: DataFrame) -> DataFrame:
        both = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionAll(links.select("b", "a"))
        return connected_components(both).select(F.col("node").alias("id"), F.col("label").alias("class_id"))

    joined = classes(links)
    placed = full.join(joined, "id", "left").select("id", "band", F.coalesce("class_id", "id").alias("class"))
    mixed = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    open_ = placed.join(mixed, "band", "left_semi").select("id", "class").distinct()
    third = compared(_similar_pairs(texts.join(open_, "id").checkpoint(), size, threshold)).where("near")
    final = classes(joined.select(F.col("id").alias("a"), F.col("class_id").alias("b")).unionAll(third.select("a", "b")))
    labelled = signed.select("id").join(final, "id", "left").select("id", F.coalesce("class_id", "id").alias("class_id")).checkpoint()
    sizes = labelled.groupBy(F.col("class_id").alias("class")).agg(F.count("*").alias("class_size"))
    return labelled.join(sizes, F.col("class_id").eqNullSafe(F.col("class"))).select(
        F.col("id").alias(key), "class_id", "class_size", F.coalesce(F.col("class_id") == F.col("id"), F.lit(True)).alias("kept")
    )
