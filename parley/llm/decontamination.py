"""Benchmark decontamination with suffix arrays of the training texts.

Each slice of the documents gets a suffix array over its words: the places of
all suffixes that could match the test set, in lexicographic order of their
words. Every suffix of the test set is then looked up by binary search, which
gives all its verbatim occurrences and where they are. Overlapping matches
join into the longest verbatim passages.

A suffix is left out of the array only if one of its first words does not
occur in the test set at all, so no match is lost and the arrays stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.rows import numbered
from parley.llm.words import find_words, slices, text_bytes

BLOCK_BYTES = 16 << 20
"""Test text that one pass over the documents compares them with."""


class TestSet:
    """The test suffixes of ``width`` words, sorted, and the items that hold each.

    ``items`` are (name, text) pairs. A text of fewer words is one suffix of its own
    length. A word is its place in the sorted vocabulary, from 1; 0 fills short rows.
    """

    __test__ = False

    def __init__(self, items: list[tuple[str, str]], width: int) -> None:
        words = find_words(*text_bytes(pa.array([text for _, text in items], pa.string())))
        self.width = width
        numbers: dict[str, int] = {}
        named = np.array([numbers.setdefault(name, len(numbers)) for name, _ in items], np.int64)
        self.names = list(numbers)
        self.vocabulary = np.unique(words.hashes)
        ids = np.searchsorted(self.vocabulary, words.hashes) + 1
        first = np.flatnonzero(np.diff(words.texts, prepend=-1))
        counts = np.diff(np.append(first, len(ids)))
        runs = np.maximum(counts - width + 1, 1)
        places = np.arange(runs.sum()) + np.repeat(first - np.cumsum(runs) + runs, runs)
        lengths = np.minimum(np.repeat(first + counts, runs) - places, width)
        keys, row = np.unique(rows_of(ids, places, lengths, width), return_inverse=True)
        self.keys, self.lengths = keys, np.zeros(len(keys), np.int64)
        self.lengths[row] = lengths
        pairs = np.unique(np.stack([row.ravel(), named[words.texts[places]]]), axis=1)
        self.item = pairs[1]
        self.item_from = np.searchsorted(pairs[0], np.arange(len(keys) + 1))
        self.shortest = int(self.lengths.min(initial=width))


def rows_of(ids: np.ndarray, places: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """The first ``lengths`` word ids from each place as bytes that sort like the words."""
    steps = np.arange(width)
    at = np.minimum(places[:, None] + steps, max(len(ids) - 1, 0))
    rows = np.where(steps < lengths[:, None], ids[at] if len(ids) else 0, 0)
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * width}").ravel()


def matches(test: TestSet, texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (first word, test suffix) occurrences in words that lie text after text."""
    none = np.zeros(0, np.int64)
    if not len(hashes) or not len(test.keys):
        return none, none
    ids = np.minimum(np.searchsorted(test.vocabulary, hashes), len(test.vocabulary) - 1)
    ids = np.where(test.vocabulary[ids] == hashes, ids + 1, 0)
    ends = np.flatnonzero(np.append((ids[:-1] == 0) | (texts[1:] != texts[:-1]), True))
    run = np.repeat(ends, np.diff(ends, prepend=-1)) + (ids[np.repeat(ends, np.diff(ends, prepend=-1))] > 0) - np.arange(len(ids))
    places = np.flatnonzero((run >= test.shortest) & (ids > 0))
    rows = rows_of(ids, places, np.minimum(run[places], test.width), test.width)
    order = np.argsort(rows, kind="stable")
    suffixes = rows[order]
    low = np.searchsorted(suffixes, test.keys)
    high = np.searchsorted(suffixes, test.keys, "right")
    short = np.flatnonzero(test.lengths < test.width)
    for i in short:  # a short suffix also begins longer ones
        last = test.keys[i].ljust(4 * int(test.lengths[i]), b"\0").ljust(4 * test.width, b"\xff")
        high[i] = np.searchsorted(suffixes, np.array(last, suffixes.dtype), "right")
    found = high - low
    flat = np.arange(found.sum()) + np.repeat(low - np.cumsum(found) + found, found)
    return places[order[flat]], np.repeat(np.arange(len(found)), found)


def _search(batches: Iterator[pa.RecordBatch], block: Broadcast) -> Iterator[pa.RecordBatch]:
    test: TestSet = block.value
    for batch in batches:
        for part in slices(batch, "text"):
            words = find_words(*text_bytes(part.column("text")))
            places, suffix = matches(test, words.texts, words.hashes)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, places, 1)
            np.add.at(change, places + test.lengths[suffix], -1)
            hit = np.flatnonzero(np.cumsum(change[:-1]))
            counts = np.bincount(words.texts, minlength=part.num_rows)
            first = np.cumsum(counts) - counts
            pairs = np.unique(np.stack([words.texts[places], suffix]), axis=1)
            items = test.item_from[pairs[1] + 1] - test.item_from[pairs[1]]
            flat = np.arange(items.sum()) + np.repeat(test.item_from[pairs[1]] - np.cumsum(items) + items, items)
            named = np.unique(np.stack([np.repeat(pairs[0], items), test.item[flat]]), axis=1)
            rows = np.arange(part.num_rows + 1)
            hits = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(words.texts[hit], rows), pa.int32()),
                pa.array(hit - first[words.texts[hit]], pa.int32()),
            )
            names = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(named[0], rows), pa.int32()),
                pa.array([test.names[i] for i in named[1]], pa.string()),
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(counts, pa.int64()), hits, names], ["id", "n_words", "hits", "items"]
            )


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    width: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Verbatim passages of the test set in every document.

    One row per row of ``documents``: the key, ``n_words``, ``hits`` (places,
    from 0, of the words inside a match of ``width`` test words), ``items`` (ids
    of the matched items, as text) and ``contaminated``. An item of fewer words
    matches as a whole; one without words never does. Null texts have no words,
    items without an id are named ``""``, repeated items count once. Repeated
    documents count alike. The test set is compared in blocks of about ``block_bytes``,
    with one pass over the documents for each, so it may have any size.
    """
    spark = documents.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("name"), F.coalesce(F.col(item_text), F.lit("")).alias("content")
    )
    total = items.agg(F.sum(F.octet_length("content") + 100)).first()[0] or 0
    blocks = total // block_bytes + 1
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    if blocks > 1:
        whole = numbered(rows)
        rows = whole.select(F.col("row").alias("id"), "document.text")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, hits array<int>, items array<string>"
    passes = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("name", "content"), F.lit(blocks)) == number)
        test = spark.sparkContext.broadcast(TestSet([tuple(row) for row in block.collect()], width))
        passes.append(rows.mapInArrow(partial(_search, block=test), schema))
    found = passes[0]
    if blocks > 1:
        found = (
            reduce(DataFrame.unionAll, passes)
            .groupBy("id")
            .agg(
                F.max("n_words").alias("n_words"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            )
            .withColumnRenamed("id", "row")
            .join(whole.select("row", "document.id"), "row")
        )
    return found.select(F.col("id").alias(key), "n_words", "hits", "items", (F.size("hits") > 0).alias("contaminated"))


def match_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """``benchmark_matches`` in counts: the key, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated``."""
    return found.select(
        key,
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")).cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
