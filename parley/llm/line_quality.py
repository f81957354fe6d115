"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, and what the lines before
and after it look like, speaks for one of the two; the chain adds how likely the
state changes from line to line. Forward-backward gives each line's probability
of being good, and a document's quality is their mean, weighted by line length.
The weights are learned from documents labelled as a whole, whose lines all take
the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.words import chains, find_words, slices, text_bytes

TRAINING_DOCUMENTS = 4000
"""Labelled documents that the model is learned from at most."""

_CODES = np.arange(256)
_KINDS = np.stack(
    [
        (_CODES >= 65) & (_CODES <= 90),
        ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128),
        (_CODES >= 48) & (_CODES <= 57),
        np.isin(_CODES, list(b" \t\r")),
        np.isin(_CODES, list(b".,;:?'\"-()")),
    ]
)
FEATURES = 11


class Lines(NamedTuple):
    """The lines of some texts in order: features, bytes, and how many each text has."""

    features: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def find_lines(column: pa.Array) -> Lines:
    """The lines of each text with their features. Every text has at least one line."""
    data, offsets = text_bytes(column)
    total = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    texts = np.concatenate([np.searchsorted(offsets, breaks, "right") - 1, np.arange(total)])
    order = np.lexsort((np.concatenate([breaks, offsets[1:]]), texts))
    ends, texts = np.concatenate([breaks, offsets[1:]])[order], texts[order]
    counts = np.bincount(texts, minlength=total)
    first = np.cumsum(counts) - counts
    starts = np.append(0, ends[:-1] + 1)
    starts[first] = offsets[:-1]
    sizes = ends - starts
    letters = []
    for kind in _KINDS:
        sums = np.append(0, np.cumsum(kind[data], dtype=np.int32))
        letters.append(sums[ends] - sums[starts])
    upper, lower, digits, blanks, marks = letters
    words = find_words(data, offsets)
    line = np.searchsorted(starts, words.starts, "right") - 1
    number = np.bincount(line, minlength=len(ends))
    sums = np.append(np.uint64(0), np.cumsum(words.hashes))
    at = np.append(0, np.cumsum(number))
    content = sums[at[1:]] - sums[at[:-1]]
    keys = np.lexsort((np.arange(len(ends)), content, texts))
    again = np.zeros(len(ends), bool)
    again[keys[1:]] = (content[keys[1:]] == content[keys[:-1]]) & (texts[keys[1:]] == texts[keys[:-1]])
    same = np.zeros(len(words.hashes), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
    repeated = np.bincount(line, same, minlength=len(ends))
    odd = sizes - upper - lower - digits - blanks - marks
    one, word = np.maximum(sizes, 1), np.maximum(number, 1)
    features = np.stack(
        [
            np.ones(len(ends)),
            sizes == 0,
            np.log1p(sizes) / 8,
            upper / one * 3,
            digits / one * 3,
            odd / one * 8,
            odd > 0,
            marks / word,
            np.minimum((upper + lower) / word, 30) / 10,
            again & (number > 0),
            repeated / word * 3,
        ],
        axis=1,
    ).astype(np.float32)
    return Lines(features, sizes, counts)


class Chain:
    """Forward-backward over many chains of two states at once."""

    def __init__(self, counts: np.ndarray) -> None:
        self.first, self.active = chains(counts)

    def run(self, scores: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Probability of each state of each link, summed probability of each pair of neighbours, log of the norm.

        ``scores`` are log potentials by link and state, ``change`` those of a state after another.
        """
        top = scores.max(axis=1, keepdims=True)
        seen = np.exp(scores - top)
        step = np.exp(change)
        forward, norms = np.empty_like(seen), np.ones(len(seen))
        for t, n in enumerate(self.active):
            at = self.first[:n] + t
            now = seen[at] if not t else (forward[at - 1] @ step) * seen[at]
            norms[at] = now.sum(axis=1)
            forward[at] = now / norms[at, None]
        backward, pairs = np.ones_like(seen), np.zeros((2, 2))
        for t in range(len(self.active) - 1, 0, -1):
            at = self.first[: self.active[t]] + t
            later = backward[at] * seen[at] / norms[at, None]
            backward[at - 1] = later @ step.T
            pairs += step * (forward[at - 1].T @ later)
        return forward * backward, pairs, float(np.log(norms).sum() + top.sum())


class Model(NamedTuple):
    """Weights for good against bad: of a line, the line before and the line after; and of state changes."""

    weights: np.ndarray
    change: np.ndarray


def with_neighbours(lines: Lines) -> np.ndarray:
    """Features of each line, the one before and the one after; zeros at a text's edges."""
    features = lines.features
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    first = np.cumsum(lines.counts) - lines.counts
    before[first] = 0
    after[first + lines.counts - 1] = 0
    return np.concatenate([features, before, after], axis=1)


def learn(lines: Lines, good: np.ndarray, steps: int = 250, decay: float = 1e-3) -> Model:
    """Fit the field to texts whose lines are all good or all bad, by Adam on the mean log-likelihood of a text."""
    model = np.zeros(3 * FEATURES + 4)
    if not len(good):
        return Model(model[:-4], model[-4:].reshape(2, 2))
    x, chain, total = with_neighbours(lines), Chain(lines.counts), len(good)
    state = np.repeat(good.astype(int), lines.counts)
    links = lines.counts - 1
    pairs_seen = np.diag([links[~good.astype(bool)].sum(), links[good.astype(bool)].sum()])
    mean, spread = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, steps + 1):
        score = x @ model[:-4]
        marginal, pairs, _ = chain.run(np.stack([-score / 2, score / 2], axis=1), model[-4:].reshape(2, 2))
        slope = np.concatenate([x.T @ (state - marginal[:, 1]), (pairs_seen - pairs).ravel()]) / total - decay * model
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        model = model + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Model(model[:-4], model[-4:].reshape(2, 2))


def score_texts(model: Model, column: pa.Array) -> tuple[np.ndarray, np.ndarray, Lines]:
    """Quality of each text, probability that each line is good, and the lines."""
    lines = find_lines(column)
    score = with_neighbours(lines) @ model.weights
    marginal, _, _ = Chain(lines.counts).run(np.stack([-score / 2, score / 2], axis=1), model.change)
    weight = lines.sizes + 1.0
    text = np.repeat(np.arange(len(lines.counts)), lines.counts)
    whole = np.bincount(text, weight * marginal[:, 1], len(lines.counts)) / np.maximum(np.bincount(text, weight, len(lines.counts)), 1)
    return np.clip(whole, 0, 1), marginal[:, 1], lines


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            lines = find_lines(part.column("text"))
            edges = np.append(0, np.cumsum(lines.counts))
            rows = [lines.features[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, pa.binary()), part.column("good")], ["id", "lines", "good"])


def learn_quality(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = TRAINING_DOCUMENTS
) -> Model:
    """The model for ``score_quality`` from ``labels`` (key, 1 for good and 0 for bad).

    Learned from ``most`` labelled documents at most, those of the smallest key hash. Null keys, texts and
    labels are left out, a key with both labels is bad; without any label every text scores 0.5.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("id"))
        .agg(F.min(label).cast("long").alias("good"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most)
    )
    rows = (
        documents.where(F.col(text).isNotNull())
        .select(F.col(key).alias("id"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("id", "text", "good")
    )
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_featured, f"id {kind}, lines binary, good long").orderBy("id", "lines").collect()
    parts = [np.frombuffer(row.lines, np.float32).reshape(-1, FEATURES) for row in found]
    counts = np.array([len(part) for part in parts], np.int64)
    features = np.concatenate(parts) if parts else np.zeros((0, FEATURES), np.float32)
    return learn(Lines(features, np.zeros(0), counts), np.array([row.good for row in found]))


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            scores, line_scores, lines = score_texts(model, part.column("text"))
            bad = np.add.reduceat(line_scores < 0.5, np.cumsum(lines.counts) - lines.counts, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(scores), pa.array(lines.counts), pa.array(bad)], ["id", "score", "n_lines", "n_bad_lines"]
            )


def score_quality(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Quality of every whole text: the key, ``score`` (0 to 1), ``n_lines`` and ``n_bad_lines``.

    One row per row of ``documents``. Null texts are scored as empty ones: a single empty line. Repeated rows score alike;
    other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double, n_lines long, n_bad_lines long"
    return rows.mapInArrow(partial(_score, model=model), schema).withColumnRenamed("id", key)


def _keep(batches: Iterator[pa.RecordBatch], model: Model, text: str, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, text):
            yield part.filter(pa.array(score_texts(model, part.column(text))[0] >= least))


def keep_good(documents: DataFrame, model: Model, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``documents``, with all columns, whose text has a quality of ``least`` or more."""
    return documents.mapInArrow(partial(_keep, model=model, text=text, least=least), documents.schema)
