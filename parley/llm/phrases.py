"""Phrases whose words occur together far more often than apart, per language.

Every word is a suffix of its piece of text, cut after four words. Suffixes are sorted only as
far as it takes to count phrases:

1. Words and word pairs are counted by hash. A bitmap of fixed size holds the frequent ones, and no
   suffix goes beyond them. A false hit costs a longer suffix, not correctness.
2. Equal suffixes of a slice of text become one with its number; short ones are added up per task. They are dealt to tasks by
   language and leading words.
3. A task sorts its suffixes with a multikey three-way quicksort: at each depth the words of a partition
   are parted into less, equal and greater than one of them. The size of an equal partition is the count of
   its phrase, and it goes on with the next word. Partitions too small for a frequent phrase are abandoned.

Phrases are then scored at their weakest cut, and parts of longer phrases give way to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.token_ids import binary_array, gather
from parley.llm.words import LOWER, hashes_between, mix, slices, text_bytes
from parley.session import run_dir

WORDS = 4
"""Words of the longest phrases."""
BITMAP_BITS = 27
SORTED_SUFFIXES = 1 << 18
"""Suffixes that are sorted at a time. Those with the same three leading words stay together up to this number."""

_SUFFIX = ["route", "lang", "suffix", "times"]
_BYTES = np.arange(256)
_ENDS_PIECE = np.isin(_BYTES, [*b".,;:!?", *range(0x0A, 0x0E)])
_IN_WORD = ~_ENDS_PIECE & ~np.isin(_BYTES, [0x20, 0x09])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HEAD = ~np.uint64(0xFFFFFF)
"""Hashes are counted by their first 40 bits."""


class Words(NamedTuple):
    """The words of a slice in order, A-Z in lower case, and the hashes of each with the words before it in its piece.

    ``text`` holds the words with a space after each. ``follows[k]`` tells whether ``k`` more words of the piece follow.
    """

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    langs: np.ndarray
    hashes: list[np.ndarray]
    follows: list[np.ndarray]


def find_words(texts: pa.Array, langs: np.ndarray, lang_hashes: np.ndarray) -> Words:
    """The words of some texts; ``langs`` has the language number of each text."""
    data, offsets = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n"))
    inside = _IN_WORD[data]
    after = np.append(False, inside[:-1])[: len(inside)] & ~inside
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1])[: len(inside)])
    ends = np.flatnonzero(after)
    pieces = np.cumsum(_ENDS_PIECE[data])[starts]
    langs = langs[np.searchsorted(offsets, starts, "right") - 1]
    data = np.where(inside, LOWER[data], np.uint8(32))
    single = hashes_between(data, starts, ends)
    text = data[inside | after]
    sizes = ends - starts + 1
    starts = np.cumsum(sizes) - sizes
    hashes, follows = [mix(single + lang_hashes[langs])], [np.ones(len(starts), bool)]
    for more in range(1, WORDS):
        following = np.zeros(len(starts), bool)
        following[:-more] = pieces[more:] == pieces[:-more]
        joined = np.append(single[more:], np.zeros(min(more, len(single)), np.uint64))
        hashes.append(mix(hashes[-1] * _FACTOR + joined))
        follows.append(following)
    return Words(text, starts, starts + sizes - 1, langs, hashes, follows)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words]]:
    """The languages and words of each slice."""
    for batch in batches:
        for part in slices(batch, "text"):
            langs = part.column("lang").dictionary_encode()
            hashes = hashes_between(*(lambda data, edges: (data, edges[:-1], edges[1:]))(*text_bytes(langs.dictionary)))
            yield langs.dictionary, find_words(part.column("text"), langs.indices.to_numpy(), hashes)


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of words and word pairs, and how often each occurs in a slice."""
    for _, words in _words(batches):
        heads, times = np.unique(np.append(words.hashes[0], words.hashes[1][words.follows[1]]) & _HEAD, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(heads.view(np.int64)), pa.array(times)], ["head", "times"])


def _bitmap(heads: DataFrame) -> np.ndarray:
    """A bit for each hash, by its first ``BITMAP_BITS`` bits; at most 16 MB."""
    place = F.shiftrightunsigned("head", 64 - BITMAP_BITS) + 1
    blocks = (
        heads.groupBy((F.bitmap_bucket_number(place) - 1).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros((1 << (BITMAP_BITS - 15), 1 << 12), np.uint8)
    for block, bits in zip(blocks.column("block").to_pylist(), blocks.column("bits").to_pylist()):
        bitmap[block] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def _frequent(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _suffixes(batches: Iterator[pa.RecordBatch], bitmap: Broadcast) -> Iterator[pa.RecordBatch]:
    """The distinct suffixes of each slice as far as they may be frequent, with their number and route.

    Suffixes of up to two words repeat from slice to slice, so a task adds them up before it gives them out.
    """
    short: list[pa.Table] = []
    for langs, words in _words(batches):
        if not len(words.starts):
            continue
        pair = words.follows[1] & _frequent(words.hashes[1], bitmap.value)
        size = _frequent(words.hashes[0], bitmap.value).astype(np.int64)
        run = pair.copy()
        for more in range(1, WORDS):
            size += run
            run[:-more] &= pair[more:]
            run[-more:] = False
        last = np.minimum(np.arange(len(size)) + np.maximum(size, 1) - 1, len(size) - 1)
        lengths = np.where(size > 0, words.ends[last] - words.starts, 0)
        suffixes = binary_array(gather(words.text, words.starts, lengths), np.append(0, np.cumsum(lengths))).dictionary_encode()
        codes = suffixes.indices.to_numpy().astype(np.int64) * len(langs) + words.langs
        codes, first, times = np.unique(codes, return_index=True, return_counts=True)
        size = size[first]
        route = np.choose(np.minimum(size, 3), [np.uint64(0), *(hashes[first] for hashes in words.hashes[:3])])
        columns = [
            pa.array(route.view(np.int64)),
            langs.take(pa.array(codes % len(langs))),
            suffixes.dictionary.cast(pa.large_string()).cast(pa.string()).take(pa.array(codes // len(langs))),
            pa.array(times),
        ]
        found = pa.table(columns, _SUFFIX)
        yield from found.filter(pa.array(size > 2)).to_batches(1 << 14)
        short.append(found.filter(pa.array(size < 3)))
        if sum(map(len, short)) > SORTED_SUFFIXES:
            short = [_added_up(short)]
            if len(short[0]) > SORTED_SUFFIXES // 2:
                yield from short.pop().to_batches(1 << 14)
    if short:
        yield from _added_up(short).to_batches(1 << 14)


def _added_up(suffixes: list[pa.Table]) -> pa.Table:
    """Each suffix once, with all its occurrences."""
    return pa.concat_tables(suffixes).group_by(_SUFFIX[:3], use_threads=False).aggregate([("times", "sum")]).rename_columns(_SUFFIX)


def sorted_counts(words: np.ndarray, times: np.ndarray, least: int, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of suffixes: an example row, the depth and the count of every prefix.

    ``words`` has a row of word numbers per suffix, closed by zeros. Of the ``whole`` suffixes, whose first four
    columns no other task has, partitions below ``least`` are abandoned from that depth on.
    """
    rows, found = np.arange(len(words)), []
    sizes, depths = np.array([len(words)]), np.zeros(1, np.int64)
    while len(rows):
        starts = np.cumsum(sizes) - sizes
        group = np.repeat(np.arange(len(sizes)), sizes)
        values = words[rows, depths[group]]
        middle = np.sort(np.stack([values[starts], values[starts + sizes // 2], values[starts + sizes - 1]]), axis=0)[1]
        part = 3 * group + np.sign(values - middle[group]) + 1
        order = np.argsort(part, kind="stable")
        rows = rows[order]
        counts = np.bincount(part, minlength=3 * len(sizes))
        filled = np.flatnonzero(counts)
        sizes, depths = counts[filled], depths[filled // 3]
        starts = np.cumsum(sizes) - sizes
        weights = np.add.reduceat(times[rows], starts)
        equal = filled % 3 == 1
        ended = equal & (middle[filled // 3] == 0)
        frequent = (weights >= least) | (depths < 3) | ~np.logical_and.reduceat(whole[rows], starts)
        met = equal & ~ended & frequent
        found.append((rows[starts][met], depths[met], weights[met]))
        depths = depths + equal
        stay = frequent & ~ended & (depths < words.shape[1])
        rows, sizes, depths = rows[np.repeat(stay, sizes)], sizes[stay], depths[stay]
    rows, depths, weights = (np.concatenate(column) for column in zip(*found))
    return rows, depths, weights


def _phrase_counts(suffixes: pa.Table, least: int, whole: np.ndarray) -> pa.RecordBatch:
    """The count of every phrase that some suffixes begin with; an empty phrase counts all words of its language."""
    texts = suffixes.column("suffix").combine_chunks()
    split = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(split).to_numpy().astype(np.int64)
    flat = pc.list_flatten(split)
    numbers = flat.dictionary_encode().indices.to_numpy() + 1
    numbers[pc.equal(flat, "").to_numpy(zero_copy_only=False)] = 0
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    words = np.zeros((len(sizes), WORDS + 1), np.int64)
    words[:, 0] = suffixes.column("lang").combine_chunks().dictionary_encode().indices.to_numpy() + 1
    words[row, column + 1] = numbers
    ends = np.zeros((len(sizes), WORDS + 1), np.int64)
    ends[row, column + 1] = pc.binary_length(flat).to_numpy() + (column > 0)
    ends = np.cumsum(ends, axis=1)
    rows, depths, counts = sorted_counts(words, suffixes.column("times").to_numpy(), least, whole)
    data, offsets = text_bytes(texts)
    lengths = ends[rows, depths]
    phrases = binary_array(gather(data, offsets[rows], lengths), np.append(0, np.cumsum(lengths)))
    columns = [
        suffixes.column("lang").combine_chunks().take(pa.array(rows)),
        phrases.cast(pa.large_string()).cast(pa.string()),
        pa.array(depths),
        pa.array(counts),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "times"])


def _sort(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Phrase counts of a task's suffixes, which come in the order of their routes."""
    held, n, open_ = [], 0, None

    def counted(suffixes: pa.Table, next_route: int | None) -> Iterator[pa.RecordBatch]:
        route = suffixes.column("route").to_numpy()
        table = _phrase_counts(suffixes, least, (route != open_) & (route != next_route))
        yield from pa.Table.from_batches([table]).to_batches(1 << 14)

    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n > SORTED_SUFFIXES:
            suffixes = pa.Table.from_batches(held)
            route = suffixes.column("route").to_numpy()
            # Up to the last change of route, or all but the last row of a single route.
            cut = int(np.searchsorted(route, route[-1])) or n - 1
            yield from counted(suffixes.slice(0, cut), int(route[cut]))
            open_ = int(route[cut - 1])
            held, n = suffixes.slice(cut).to_batches(), n - cut
    if n:
        yield from counted(pa.Table.from_batches(held), None)


def phrase_counts(documents: DataFrame, least: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """How often every phrase of up to four words occurs per language, for those that occur ``least`` times or more.

    Columns: ``lang``, ``phrase``, ``size`` and ``n``. The row of size 0 counts all words. Some rarer words are given too.
    """
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    heads = texts.mapInArrow(_heads, "head long, times long").groupBy("head").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    bitmap = documents.sparkSession.sparkContext.broadcast(_bitmap(heads))
    return (
        texts.mapInArrow(partial(_suffixes, bitmap=bitmap), "route long, lang string, suffix string, times long")
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(partial(_sort, least=least), "lang string, phrase string, size long, times long")
        .groupBy("lang", "phrase", "size")
        .agg(F.sum("times").alias("n"))
        .where((F.col("n") >= least) | (F.col("size") < 2))
    )


def _part(first: Column | int, size: Column | int) -> Column:
    """Some words of a phrase, counted from 1."""
    return F.array_join(F.slice("words", first, size), " ")


def collocations(documents: DataFrame, least: int = 30, share: int = 80, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words per language, by how much their words belong together.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and those into words at spaces and tabs.
    A phrase that occurs ``a`` times, ``least`` or more, is cut after each word but the last. With ``l`` and ``r``, how often the two sides
    occur, a cut scores 2,000,000 a / (l + r), rounded down; the lowest one counts, the first of equals. A
    phrase gives way if a longer one that contains it occurs at least ``share`` percent as often. Columns: ``lang`` (``und`` for null),
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. Equal scores
    are ranked by ``a``, then by phrase. Null and empty texts have no words, repeated rows count
    each time, and other columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "phrases")
    phrase_counts(documents, least, lang, text).write.parquet(folder)
    counts = spark.read.parquet(folder)
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    def times(side: str, name: str) -> DataFrame:
        return spark.read.parquet(folder).where("size between 1 and 3").select("lang", F.col("phrase").alias(side), F.col("n").alias(name))

    wide = "decimal(38,0)"
    score = F.expr(f"(cast(2000000 as {wide}) * cast(a as decimal(19,0))) div (cast(l as {wide}) + r)")
    scored = (
        phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)).alias("k"))
        .select("lang", "phrase", F.col("n").alias("a"), "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size").cast("int")).alias("right"))
        .join(times("left", "l"), ["lang", "left"])
        .join(times("right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size").cast("int") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size").cast("int") - size + 1), lambda first: F.array_join(F.slice("words", first, size), " ")))))
    longer = phrases.where("size > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    gives_way = F.coalesce(F.col("longer").cast(wide) * 100 >= F.col("a").cast(wide) * share, F.lit(False))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (
        scored.join(longer, ["lang", "phrase"], "left")
        .where(~gives_way)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
    )
    total = spark.read.parquet(folder).where("size = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
