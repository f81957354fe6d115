"""Alignment of two tokenizers on the same texts, and how often their tokens meet.

Both token sequences of a text lie over the same bytes. For every token start, ``merge_asof``, keyed by
document, finds the token of the other side that covers it; the two directions together give every
pair of overlapping tokens, a link. Places where both sides end a token cut the text into
groups of tokens that stand for the same bytes.

How often two ids are linked in the whole corpus is counted in blocks of documents: a block
lists its distinct pairs once, gets their counts back, and adds them up for its documents.
The blocks are written to the shared folder in between, so texts are read once.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from parley.llm.token_ids import WordIds, gather, library_words, spaced_words
from parley.llm.words import slices
from parley.session import run_dir

BLOCK_LINKS = 1 << 24
"""Links that a block has at most, unless one slice of text has more."""
_B_IDS = 1 << 32
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Tokens(NamedTuple):
    """Tokens in a row: id, text, first and end byte."""

    ids: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Side:
    """One tokenizer: the ids of words, and the bytes that each id stands for."""

    def __init__(self, words: WordIds, pieces: list[bytes]) -> None:
        self.words = words
        self.sizes = np.array([len(piece) for piece in pieces], np.int64)
        edges = np.append(0, np.cumsum(self.sizes))
        self.starts, self.data = edges[:-1], np.frombuffer(b"".join(pieces), np.uint8)
        # Each id as text, with the character that may follow it in a group.
        texts = [f"{i}{mark}".encode() for i in range(len(pieces)) for mark in ",|;"]
        self.text_sizes = np.array([len(text) for text in texts], np.int64)
        self.text_starts = np.append(0, np.cumsum(self.text_sizes))[:-1]
        self.text_data = np.frombuffer(b"".join(texts), np.uint8)


@lru_cache(maxsize=2)
def byte_level_side(path: str) -> Side:
    """A byte-level ``tokenizers`` file; each of its characters stands for a byte."""
    from tokenizers import Tokenizer

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    code = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}
    tokenizer = Tokenizer.from_file(path)
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return Side(library_words(path, True), [bytes(code[c] for c in name) for name in names])


@lru_cache(maxsize=2)
def piece_side(path: str) -> Side:
    """A sentencepiece model, which puts a space before every text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, blank = [], model.piece_to_id("▁")

    def encode(words: list[str]) -> list[list[int]]:
        # A space alone ends a text; the library gives no ids for what is left of it.
        return [ids or [blank] for ids in model.encode([word[1:] for word in words], num_threads=1)]

    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        pieces.append(bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode())
    return Side(WordIds(encode), pieces)


def _tokens(side: Side, parts: pa.LargeBinaryArray, first: np.ndarray) -> tuple[Tokens, np.ndarray]:
    """The tokens of some texts, and which texts their bytes give back."""
    ids, counts = side.words.of(parts)
    edges = np.append(0, np.cumsum(counts))[first]
    data = gather(side.data, side.starts[ids], side.sizes[ids])
    ends = np.cumsum(side.sizes[ids])
    _, offsets, wanted = parts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[first]
    wanted = np.frombuffer(wanted, np.uint8)
    bounds = np.append(0, ends)[edges]
    same = np.diff(bounds) == np.diff(offsets)
    if same.all():
        same &= np.add.reduceat(np.append(data != wanted[: len(data)], False), bounds[:-1]) == 0
    else:
        for i in np.flatnonzero(same):
            same[i] = np.array_equal(data[bounds[i] : bounds[i + 1]], wanted[offsets[i] : offsets[i + 1]])
    return Tokens(ids, np.repeat(np.arange(len(first) - 1), np.diff(edges)), ends - side.sizes[ids], ends), same


def _only(tokens: Tokens, texts: np.ndarray) -> Tokens:
    """The tokens of some texts, whose bytes now lie in a row."""
    kept = texts[tokens.texts]
    sizes = (tokens.ends - tokens.starts)[kept]
    ends = np.cumsum(sizes)
    return Tokens(tokens.ids[kept], tokens.texts[kept], ends - sizes, ends)


def links(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens whose bytes overlap, as places in ``a`` and ``b``."""

    def covering(side: Tokens, other: Tokens) -> np.ndarray:
        starts = pd.DataFrame({"at": side.starts, "document": side.texts})
        tokens = pd.DataFrame({"at": other.starts, "document": other.texts, "place": np.arange(len(other.ids))})
        return pd.merge_asof(starts, tokens, on="at", by="document")["place"].to_numpy(np.int64)

    under_b, under_a = covering(b, a), covering(a, b)
    # Two tokens that start together find each other in both directions.
    twice = b.starts[under_a] == a.starts
    return np.append(under_b, np.flatnonzero(~twice)), np.append(np.arange(len(b.ids)), under_a[~twice])


def _group_texts(a: Tokens, b: Tokens, side_a: Side, side_b: Side, n_texts: int) -> tuple[np.ndarray, list[str]]:
    """The number of groups of each text, and the digest of their ids."""
    shared = np.intersect1d(a.ends, b.ends, assume_unique=True)
    last_a, last_b = np.isin(a.ends, shared, assume_unique=True), np.isin(b.ends, shared, assume_unique=True)
    groups = np.bincount(a.texts[last_a], minlength=n_texts)
    in_a, in_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    edges_a, edges_b = np.append(0, np.flatnonzero(last_a) + 1), np.append(0, np.flatnonzero(last_b) + 1)
    place_a = np.arange(len(a.ids)) + edges_b[in_a]
    place_b = np.arange(len(b.ids)) + edges_a[in_b + 1]
    sizes, starts = np.empty((2, len(a.ids) + len(b.ids)), np.int64)
    text_a, text_b = a.ids * 3 + last_a, b.ids * 3 + 2 * last_b
    sizes[place_a], sizes[place_b] = side_a.text_sizes[text_a], side_b.text_sizes[text_b]
    starts[place_a], starts[place_b] = side_a.text_starts[text_a], side_b.text_starts[text_b] + len(side_a.text_data)
    written = gather(np.append(side_a.text_data, side_b.text_data), starts, sizes)
    counts = np.bincount(a.texts, minlength=n_texts) + np.bincount(b.texts, minlength=n_texts)
    edges = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))].tolist()
    view = memoryview(written)
    return groups, [hashlib.sha256(view[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(edges[:-1], edges[1:])]


class _Block:
    """Documents whose pairs are counted together."""

    def __init__(self) -> None:
        self.columns: list[list[pa.Array]] = []
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.links = 0

    def add(self, part: pa.RecordBatch, side_a: Side, side_b: Side) -> None:
        parts, first = spaced_words(part.column("text"))
        a, right_a = _tokens(side_a, parts, first)
        b, right_b = _tokens(side_b, parts, first)
        filled = pc.fill_null(pc.greater(pc.binary_length(part.column("text")), 0), False)
        right = right_a & right_b & filled.to_numpy(zero_copy_only=False)
        a, b = _only(a, right), _only(b, right)
        n = part.num_rows
        groups, digests = _group_texts(a, b, side_a, side_b, n)
        at_a, at_b = links(a, b)
        text, pair = a.texts[at_a], a.ids[at_a].astype(np.int64) * _B_IDS + b.ids[at_b]
        order = np.lexsort((pair, text))
        text, pair = text[order], pair[order]
        new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1]))[: len(pair)])
        numbers = [np.bincount(x, minlength=n) for x in (a.texts, b.texts)]
        self.columns.append([part.column("id"), *(pa.array(x, pa.int64()) for x in (*numbers, groups, np.bincount(text, minlength=n))), pa.array(digests)])
        self.pairs.append(pair[new])
        self.times.append(np.diff(np.append(new, len(pair))))
        self.sizes.append(np.bincount(text[new], minlength=n))
        self.links += len(pair)

    def rows(self, name: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """One row per document, and one per distinct pair of the block; both carry the block's name."""
        pairs, places = np.unique(np.concatenate(self.pairs), return_inverse=True)
        times = np.concatenate(self.times)
        edges = np.append(0, np.cumsum(np.concatenate(self.sizes))).tolist()
        packed = [_packed(places[start:end], times[start:end]) for start, end in zip(edges[:-1], edges[1:])]
        names = ["id", *_COUNTS, "groups_sha256"]
        documents = dict(zip(names, (pa.concat_arrays(list(column)) for column in zip(*self.columns))))
        yield from _complete(documents | {"links": pa.array(packed, pa.binary())}, name, len(packed), schema)
        total = np.bincount(places, times, len(pairs)).astype(np.int64)
        yield from _complete({"pair": pa.array(pairs), "times": pa.array(total)}, name, len(pairs), schema)


def _packed(places: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending places and their times, as the bytes of small numbers, equal bytes side by side."""
    numbers = np.stack([np.diff(places, prepend=0), times]).astype("<i4")
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<i4").reshape(2, -1)
    return np.cumsum(numbers[0]), numbers[1]


def _complete(columns: dict[str, pa.Array], block: int, rows: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of a block's rows; columns that aren't given are null."""
    columns["block"] = pa.array(np.full(rows, block))
    table = pa.table([columns.get(field.name, pa.nulls(rows, field.type)) for field in schema], schema=schema)
    yield from table.to_batches(1 << 14)


def _align(batches: Iterator[pa.RecordBatch], a_name: str, b_name: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Documents and pairs in blocks of about ``BLOCK_LINKS``."""
    side_a, side_b = byte_level_side(SparkFiles.get(a_name)), piece_side(SparkFiles.get(b_name))
    name, block = TaskContext.get().partitionId() << 32, _Block()
    for batch in batches:
        for part in slices(batch, "text"):
            block.add(part, side_a, side_b)
            if block.links >= BLOCK_LINKS:
                yield from block.rows(name, schema)
                name, block = name + 1, _Block()
    if block.columns:
        yield from block.rows(name, schema)


def _add_up(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """The corpus counts of a block's pairs, added up for each of its documents."""
    order = np.argsort(pairs.column("pair").to_numpy())
    count, best = (pairs.column(name).to_numpy()[order] for name in ("count", "best"))
    sums = []
    for packed in documents.column("links").to_pylist():
        places, times = _unpacked(packed)
        sums.append((int(times[best[places]].sum()), int((times * count[places]).sum())))
    found = documents.select(["id", *_COUNTS, "groups_sha256"])
    for name, column in zip(("n_best", "count_sum"), zip(*sums)):
        found = found.append_column(name, pa.array(column, pa.int64()))
    return found


def align_tokens(documents: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document.

    ``byte_level`` is the path of a byte-level ``tokenizers`` file (A, which reads a space and the text), ``pieces`` that of a
    sentencepiece model without normalisation (B). Special tokens are neither added nor read from texts. One row per
    row of ``documents``: the key; ``n_a`` and ``n_b`` tokens; ``n_groups``, the shortest runs of tokens with common ends on both
    sides; ``n_links``, pairs of tokens that overlap; ``n_best``, links that no other A id
    has more often in the corpus with that B id; ``count_sum``, how often the ids of each link are linked in the corpus, added up; and
    ``groups_sha256``, the digest of the groups' ids. Null and empty texts, and those that
    either tokenizer can't give back byte for byte, have zeros and an empty digest. Null and repeated keys stay apart;
    a very long text is a block of its own; other columns are ignored.
    """
    spark = documents.sparkSession
    for path in (byte_level, pieces):
        spark.sparkContext.addFile(path)
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in _COUNTS)
    schema = f"block long, id {id_type}, {numbers}, groups_sha256 string, links binary, pair long, times long"
    names = [path.rpartition("/")[2] for path in (byte_level, pieces)]
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)
    folder = run_dir(spark, "token_links")
    rows.mapInArrow(partial(_align, a_name=names[0], b_name=names[1], schema=arrow), schema).write.parquet(folder)
    pairs = spark.read.parquet(folder).where("pair is not null").select("block", "pair", "times")
    same_b = Window.partitionBy(F.col("pair") % _B_IDS)
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("best", F.col("count") == F.max("count").over(same_b))
    known = pairs.select("block", "pair").join(counts, "pair")
    return (
        spark.read.parquet(folder)
        .where("links is not null")
        .select("block", "id", *_COUNTS, "groups_sha256", "links")
        .groupBy("block")
        .cogroup(known.groupBy("block"))
        .applyInArrow(_add_up, f"id {id_type}, {numbers}, groups_sha256 string, n_best long, count_sum long")
        .select(F.col("id").alias(key), *_COUNTS, "n_best", "count_sum", "groups_sha256")
    )
