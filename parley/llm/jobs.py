"""Corpus jobs over a folder of input tables: ``(spark, folder) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as Parquet. Every
job runs its operator on the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import decontamination, line_quality, near_duplicates as near, packing, page_text, personal_data as private, phrases
from parley.llm import exact_duplicates as exact
from parley.llm import harmonic_packing as harmonic
from parley.llm import languages as spoken
from parley.llm import repeated_passages as repeats
from parley.llm import token_alignment as alignment
from parley.llm import token_counts as tokens

SEQUENCE_BYTES = 1 << 14
"""Length of a packed training sequence, in UTF-8 bytes."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a document is in the part that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, by kind, and the words that disclose it."""
    return private.personal_data_digest(private.personal_data(read_table(spark, folder, "documents")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near.near_duplicates(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts of each document, and which one stays."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one holds already, and the digest of the rest."""
    return repeats.repeats_digest(repeats.remove_repeats(read_table(spark, folder, "documents")))


def same_words() -> Column:
    """A hash that texts share if they differ in case and white space only."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower("text"), r"\s++", " ")))


def packed(documents: DataFrame) -> DataFrame:
    """Documents packed into sequences of ``SEQUENCE_BYTES``; those with the same words are kept apart."""
    rows = documents.select("doc_id", "source", F.octet_length("text").alias("n_bytes"), same_words().alias("cluster"))
    return packing.pack_documents(rows, "n_bytes", "cluster", SEQUENCE_BYTES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place of each piece of each document; near copies are in different sequences."""
    documents = read_table(spark, folder, "documents")
    rows = near.near_marks(documents.select("doc_id", "source", F.octet_length("text").alias("n_bytes"), same_words().alias("same"), "text"))
    # Texts without a word have no near copies, but may have exact ones.
    clusters = rows.withColumn("clusters", F.concat("marks", F.array("same")))
    # Counting the plain table spares a second round of signatures.
    return packing.pack_documents(clusters, "n_bytes", "clusters", SEQUENCE_BYTES, total=documents.count())


def _vocabulary(name: str) -> str:
    """A tokenizer file of ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Documents as tokens in training sequences of 2,048 without padding, by default under ``word_bpe_49k.json``."""
    tokenizer = tokenizer or _vocabulary("word_bpe_49k.json")
    return harmonic.pack_tokens(read_table(spark, folder, "documents"), tokenizer, end_id)


def aligned_tokens(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``."""
    return alignment.align_tokens(
        read_table(spark, folder, "documents"), byte_level or _vocabulary("byte_bpe_50k.json"), pieces or _vocabulary("piece_bpe_32k.model")
    )


def token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Tokens of each document under a sentencepiece model, by default that of ``$TOKENIZER_DIR``."""
    return tokens.token_counts(read_table(spark, folder, "documents"), model or _vocabulary("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    return page_text.page_texts(read_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands word for word in the benchmark, and in which items."""
    found = decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return decontamination.match_digest(found)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, by a model that has not seen the held-out third of the labels."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = line_quality.learn_quality(documents, labels.where(~held_out("doc_id", 3, 1)))
    return line_quality.score_quality(documents, model).select(
        "doc_id",
        held_out("doc_id", 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_lines",
        "n_bad_lines",
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model that has not seen the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    known = spoken.learn_languages(documents.where(~held_out("doc_id", 5, 0)))
    return spoken.label_languages(documents, known).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score", F.size("spans").cast("long").alias("n_spans")
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"))
