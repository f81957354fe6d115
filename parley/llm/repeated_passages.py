"""Removal of passages that repeat across documents, with run-length text indexes.

A byte goes if a string of ``length`` bytes covers it that also starts in a document
with a smaller id.
Strings that may repeat are brought together first:

1. Every string contains one seed that its bytes alone determine: of all its
   substrings of ``SEED`` bytes the one with the least hash. So equal strings
   have equal seeds. Seeds that lie in one text only are left behind. A bitmap
   of fixed size holds the others; a false hit costs a row of numbers, not correctness.
2. The text around each remaining seed, as far as its strings reach, is a context.
   Contexts are compared by their hashes first: one that an earlier document has goes
   as a whole. Each task settles this among its own texts before it asks the others, so
   a passage that very many documents share stays small.
3. Only where a seed has unlike contexts, one copy of each is cut from its text and meets the others in
   one task. There they are indexed by their
   Burrows-Wheeler transform, which in repetitive text has few runs. How far a suffix
   matches its neighbour is compared at the ends of the runs only; going through the text from
   one sampled place to the next, every further match is one byte shorter.
4. Matches of ``length`` or more share a string. It goes from all contexts but that of the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.words import byte_runs, hashes_between, mix, slices, text_bytes

LENGTH = 50
SEED = 20
BITMAP_BITS = 27
INDEX_BYTES = 1 << 18
"""Context bytes that one index takes; the contexts of one seed always share an index."""
MERGED_PLACES = 1 << 18
"""Contexts that a task compares with each other before it asks other tasks."""
_LOW = np.uint64(0xFFFFFFFF)
_OWNER = np.uint64(0xFFFFFF)


class Seeds(NamedTuple):
    """The seeds of some texts: hash, text, and first and last start of the strings they stand for."""

    hashes: np.ndarray
    texts: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_seeds(data: np.ndarray, offsets: np.ndarray, length: int) -> Seeds:
    """The seed of every string of ``length`` bytes within a text; neighbours with one seed are joined."""
    span = length - SEED + 1
    total = len(data) - length + 1
    if total <= 0:
        none = np.zeros(0, np.int64)
        return Seeds(none.astype(np.uint64), none, none, none)
    hashes = byte_runs(data, SEED)
    keys = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width * 2 <= span:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    if width < span:
        keys = np.minimum(keys[: len(keys) - (span - width)], keys[span - width :])
    keys = keys[:total]
    inside = np.zeros(len(data) + 1, np.int8)
    long_ = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long_], 1)
    np.add.at(inside, offsets[1:][long_] - length + 1, -1)
    inside = np.cumsum(inside[:total], dtype=np.int8)
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1])))
    last = np.append(first[1:], total) - 1
    within = inside[first] > 0
    first, last = first[within], last[within]
    return Seeds(hashes[keys[first] & _LOW], np.searchsorted(offsets, first, "right") - 1, first, last)


def _seeds(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The seeds of each slice, cut to 40 bits, and the number of texts that have them."""
    for batch in batches:
        for part in slices(batch, "text"):
            found = find_seeds(*text_bytes(part.column("text")), length)
            number = np.cumsum(np.diff(found.texts, prepend=-1) != 0).astype(np.uint64)
            by_text = np.unique((found.hashes & ~_OWNER) | (number & _OWNER))
            seeds, texts = np.unique(by_text & ~_OWNER, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(texts)], ["seed", "texts"])


def _settle(ids: np.ndarray, seeds: np.ndarray, contexts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Contexts that no earlier document here has, and the ranges of the others, joined where they touch.

    A range has no context, and its id takes the place of the seed.
    """
    order = np.argsort(contexts)
    groups = np.flatnonzero(np.append(True, np.diff(contexts[order]) != 0)[: len(order)])
    least = np.empty_like(ids)
    least[order] = np.repeat(np.minimum.reduceat(ids[order], groups), np.diff(np.append(groups, len(order))))
    gone = ids > least
    owner, start, end = ids[gone], starts[gone], ends[gone]
    new = np.append(True, (owner[1:] != owner[:-1]) | (start[1:] > end[:-1]) | (start[1:] <= start[:-1]))[: len(owner)]
    last = np.append(new[1:], True)[: len(owner)]
    owner, start, end = owner[new], start[new], end[last]
    context = np.append(contexts[~gone], np.zeros(len(owner), np.uint64)).view(np.int64)
    columns = [
        pa.array(np.append(seeds[~gone].view(np.int64), mix(owner.view(np.uint64)).view(np.int64))),
        pa.array(context, mask=np.arange(len(context)) >= len(context) - len(owner)),
        *(pa.array(np.append(a[~gone], b)) for a, b in ((ids, owner), (starts, start), (ends, end))),
    ]
    yield from pa.table(columns, ["seed", "context", "id", "start", "end"]).to_batches(1 << 14)


def _places(batches: Iterator[pa.RecordBatch], length: int, bitmap: Broadcast) -> Iterator[pa.RecordBatch]:
    """The contexts of all shared seeds by hash, as far as they are not settled within ``MERGED_PLACES``."""
    bits = bitmap.value
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            found = find_seeds(data, offsets, length)
            shared = _marked(found.hashes, bits)
            hashes, texts, first, last = (x[shared] for x in found)
            ids = part.column("id").to_numpy()[texts]
            held.append((ids, hashes, hashes_between(data, first, last + length), first - offsets[texts], last + length - offsets[texts]))
            if sum(len(places[0]) for places in held) > MERGED_PLACES:
                yield from _settle(*map(np.concatenate, zip(*held)))
                held.clear()
    if sum(len(places[0]) for places in held):
        yield from _settle(*map(np.concatenate, zip(*held)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contexts that a text was asked for."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for row in np.flatnonzero(batch.column("places").is_valid().to_numpy(zero_copy_only=False)).tolist():
            asked = batch.column("places")[row].values
            asked = asked.filter(asked.field("seed").is_valid())
            if not len(asked):
                continue
            small, size, key = (batch.column(name)[row].as_py() for name in ("text", "size", "id"))
            text = codec.decompress(small, size, asbytes=True)
            start, end = asked.field("start"), asked.field("end")
            contexts = pa.array([text[a:b] for a, b in zip(start.to_pylist(), end.to_pylist())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [asked.field("seed"), contexts, pa.array(np.full(len(asked), key)), start], ["seed", "context", "id", "start"]
            )


def _sorted_places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``keys`` in sorted order, and the rank of each key from 1; equal keys share one."""
    size = len(keys)
    width = size.bit_length()
    if bits + width <= 64:  # sorting plain numbers is many times faster than sorting places by them
        both = np.sort((keys << np.uint64(width)) | np.arange(size, dtype=np.uint64))
        order = (both & np.uint64((1 << width) - 1)).astype(np.int64)
        ordered = both >> np.uint64(width)
    else:
        order = np.argsort(keys)
        ordered = keys[order]
    rank = np.empty(size, np.uint64)
    rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])[:size]).astype(np.uint64)
    return order, rank


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array of a text, by ranks of twice the length in each round."""
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    width = size.bit_length()
    padded = np.append(text.astype(np.uint64) + np.uint64(1), np.zeros(4, np.uint64))
    keys = np.zeros(size, np.uint64)
    for step in range(4):
        keys = (keys << np.uint64(9)) | padded[step : step + size]
    order, rank = _sorted_places(keys, 36)
    reach = 4
    while int(rank[order[-1]]) < size:
        later = np.zeros(size, np.uint64)
        later[: max(size - reach, 0)] = rank[reach:]
        order, rank = _sorted_places((rank << np.uint64(width)) | later, 2 * width)
        reach *= 2
    return order


def neighbour_matches(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, how many bytes it shares with the one before it in ``order``.

    Only suffixes at the start of a run of the Burrows-Wheeler transform are compared, eight bytes at a
    time. Within a run the suffix that begins a byte earlier has the same neighbour, and one byte more in common.
    """
    size = len(text)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    transform = np.where(order > 0, text[order - 1].astype(np.int16), -1)
    heads = np.sort(order[np.append(True, transform[1:] != transform[:-1])[:size]])
    heads = np.union1d(heads, [0]) if size else heads
    padded = np.append(text, np.zeros(8, np.uint8))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[: size + 1].copy().view("<u8").ravel()
    sampled = np.zeros(len(heads), np.int64)
    open_ = np.flatnonzero(before[heads] >= 0)
    one, two = heads[open_], before[heads[open_]]
    left = size - np.maximum(one, two)
    while len(open_):
        differ = eight[one] ^ eight[two]
        lowest = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, (np.bitwise_count(lowest - np.uint64(1)) >> 3).astype(np.int64))
        sampled[open_] += np.minimum(same, left)
        more = (same == 8) & (left > 8)
        open_, one, two, left = open_[more], one[more] + 8, two[more] + 8, left[more] - 8
    last = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, size)))
    return np.maximum(sampled[last] - (np.arange(size) - heads[last]), 0)


def first_owners(contexts: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes in each context the smallest owner of an equal one; and their number by context."""
    text = np.frombuffer(b"".join(contexts), np.uint8)
    sizes = np.array([len(c) for c in contexts])
    order = suffix_order(text)
    shared = neighbour_matches(text, order)[order] >= length
    counts = sizes - length + 1
    starts = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    owner = np.full(len(text), np.iinfo(np.int64).max)
    owner[starts] = np.repeat(owners, counts)
    groups = np.flatnonzero(~shared)
    least = np.minimum.reduceat(owner[order], groups)
    owner[order] = np.repeat(least, np.diff(np.append(groups, len(text))))
    return owner[starts], counts


def _index(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The ranges of each context that strings of earlier documents cover."""
    contexts: list[bytes] = []
    owners: list[int] = []
    places: list[tuple[int, int, int]] = []
    held, last = 0, None

    def indexed() -> pa.RecordBatch:
        first, counts = first_owners(contexts, np.array(owners), length)
        number, ids, starts = np.array(places).T
        before, counts = (np.cumsum(counts) - counts)[number], counts[number]
        row = np.repeat(np.arange(len(number)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        gone = first[before[row] + offset] < ids[row]
        row, offset = row[gone], offset[gone]
        new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(offset, prepend=-2) != 1))
        end = np.append(new[1:], len(row))[: len(new)] - 1
        start = starts[row[new]]
        for values in (contexts, owners, places):
            values.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[row[new]]), pa.array(start + offset[new]), pa.array(start + offset[end] + length)], ["id", "start", "end"]
        )

    for batch in batches:
        for seed, context, key, start in zip(*(column.to_pylist() for column in batch.columns)):
            if held > INDEX_BYTES and seed != last:
                yield indexed()
                held = 0
            if contexts and seed == last and context == contexts[-1]:
                owners[-1] = min(owners[-1], key)
            else:
                contexts.append(context)
                owners.append(key)
                held += len(context)
            places.append((len(contexts) - 1, key, start))
            last = seed
    if contexts:
        yield indexed()


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for part in slices(batch, "text"):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            small = pa.array([codec.compress(text, asbytes=True) for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("id"), small, pa.array([len(text) for text in texts], pa.int64())], ["id", "text", "size"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_bytes", "n_removed", "spans", "kept"]
    codec = pa.Codec("zstd")
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            for small, size, ranges in zip(*(part.column(name).to_pylist() for name in ("text", "size", "ranges"))):
                text = codec.decompress(small, size, asbytes=True) if size else b""
                spans: list[list[int]] = []
                for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    elif start < end:
                        spans.append([start, end])
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(text), len(text) - len(kept), [{"start": a, "end": b} for a, b in spans], kept))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))], names
            )


def _bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit for each hash in ``column``, by its first ``BITMAP_BITS`` bits."""
    place = F.shiftrightunsigned(column, 64 - BITMAP_BITS)
    words = (
        hashes.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - BITMAP_BITS}) & 63 as int))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bitmap.view(np.uint8)


def _marked(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit in a bitmap."""
    place = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Every document without the passages that an earlier document has.

    One row per row of ``documents``: the key, ``n_bytes`` and ``n_removed`` (UTF-8), ``spans`` (removed
    runs, start and end byte) and ``kept`` (the remaining bytes; a cut may split a character). Null texts
    are empty. Texts shorter than ``length`` stay whole. A document without a key stays whole and is no
    reason to cut another. Rows that repeat a key must repeat its text, and are cut alike. Other columns are ignored.
    """
    if length < SEED:
        raise ValueError(f"length must be {SEED} or more")
    rows = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = rows.where(F.col("id").isNotNull() & (F.octet_length("text") >= length))
    seeds = texts.mapInArrow(partial(_seeds, length=length), "seed long, texts long")
    shared = seeds.groupBy("seed").agg(F.sum("texts").alias("texts")).where("texts > 1")
    bitmap = documents.sparkSession.sparkContext.broadcast(_bitmap(shared, "seed"))
    by_seed, by_context = Window.partitionBy("seed"), Window.partitionBy("seed", "context")
    gone = F.col("context").isNull() | (F.min("id").over(by_context) < F.col("id"))
    asked = (
        texts.mapInArrow(partial(_places, length=length, bitmap=bitmap), "seed long, context long, id long, start long, end long")
        .repartition("seed")
        .select("id", "start", "end", "seed", gone.alias("gone"), (F.min("context").over(by_seed) < F.max("context").over(by_seed)).alias("unlike"))
        .where("gone or unlike")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end", F.when(~F.col("gone"), F.col("seed")).alias("seed"))).alias("places"))
    )
    # Whole texts are shuffled here, so they travel compressed. Both uses take the same join, so they share the shuffle.
    packed = rows.mapInArrow(_compress, "id long, text binary, size long").join(asked, "id", "left")
    ranges = (
        packed.mapInArrow(_cut, "seed long, context binary, id long, start long")
        .repartition("seed")
        .sortWithinPartitions("seed", "context")
        .mapInArrow(partial(_index, length=length), "id long, start long, end long")
        .groupBy("id")
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    )
    whole = F.filter("places", lambda place: place["seed"].isNull())
    whole = F.transform(whole, lambda place: F.struct(place["start"], place["end"]))
    spans = "array<struct<start: long, end: long>>"
    return (
        packed.join(ranges, "id", "left")
        .select("id", "text", "size", F.concat(F.coalesce(whole, F.array()), F.coalesce("ranges", F.array())).alias("ranges"))
        .mapInArrow(_remove, f"id long, n_bytes long, n_removed long, spans {spans}, kept binary")
        .withColumnRenamed("id", key)
    )


def repeats_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """``remove_repeats`` in counts: the key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``."""
    return found.select(key, "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
