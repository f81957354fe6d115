"""Personal data in texts, and the words that would give it away.

Patterns find the protected entities: mail addresses, IP addresses, card and
phone numbers. Removing those alone isn't enough where a rare word turns up
with the same entity again and again. So the whole corpus is counted: of ``N`` documents,
``n(e)`` hold the entity, ``n(t)`` the term and ``n(t, e)`` both. Of the information that
the entity carries, ``log(N / n(e))``, the term discloses the share

    log(N n(t, e) / (n(t) n(e))) / log(N / n(e))

which is 1 for a term that occurs nowhere else, and 0 or less for one that says
nothing. Terms above one threshold are generalised, above a higher one removed,
wherever they stand, also in documents without the entity. There must be evidence beyond chance: the
surroundings of the entity must differ, as copies of one passage prove nothing, and
``n(t, e) log2(N n(t, e) / (n(t) n(e)))`` must reach a number of bits.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.session import run_dir

# The look-behinds start a match at the first character of a run only, which is where the leftmost match starts.
# Possessive quantifiers keep the matcher from going back into a run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
# Runs of letters and digits with a letter among them. Mail addresses are matched too, so that their parts don't count as terms.
# They are sought at the start of a run only: \G would read a long run again after each of its terms.
TERM = PATTERNS["email"].replace(r"\G|", "") + r"|(?<![\p{L}\p{N}])\p{N}*+\p{L}[\p{L}\p{N}]*+"
SURROUNDINGS = 60
CONTEXTS = 3
EVIDENCE = 20.0
GENERALISE = 0.7
REMOVE = 0.9
_CHUNK = 256
_SPAN = "struct<kind: string, start: int, end: int, value: string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = _digits(value)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _placed(kind: str, found: Column, gaps: Column) -> Column:
    """All matches with where they start and end, from the matches and the texts between them."""
    empty = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{_SPAN}>)").alias("spans"))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.length(match["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    # Zipped outside the loop, as Spark would split the text again for every match inside it. The text behind the last match has none.
    matches = F.filter(F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap"))), lambda m: m["value"].isNotNull())
    return F.when(F.size(found) > 0, F.aggregate(matches, empty, add, lambda state: state["spans"])).otherwise(empty["spans"])


def entity_spans(text: Column, found: dict[str, Column]) -> Column:
    """All valid entities of ``text`` by kind, then place, given the matches of each pattern."""
    parts = [F.filter(_placed(kind, found[kind], F.split(text, PATTERNS[kind])), partial(_valid, kind)) for kind in KINDS]
    return F.concat(*parts)


def span_list(spans: Column) -> Column:
    """Spans as one string: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _running(sizes: str) -> list[dict[str, Column]]:
    """Steps that add ``ends``, the running total of an array of sizes. Chunks keep the work in proportion to its length."""

    def add(totals: Column, size: Column) -> Column:
        return F.array_append(totals, F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0)) + size)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.expr("cast(array() as array<int>)"), add)

    def from_start(part: Column, end: Column) -> Column:
        return end + part["totals"] - F.element_at(part["chunks"], -1)

    starts = F.sequence(F.lit(1), F.size(sizes), F.lit(_CHUNK))
    return [
        {"chunks": F.transform(starts, lambda start: total(F.slice(sizes, start, F.lit(_CHUNK))))},
        {"totals": total(F.transform("chunks", lambda chunk: F.element_at(chunk, -1)))},
        {"ends": F.flatten(F.transform(F.arrays_zip("chunks", "totals"), lambda part: F.transform(part["chunks"], partial(from_start, part))))},
    ]


def term_places(texts: DataFrame) -> DataFrame:
    """Every term of (row, text), lower-cased, as it is written, and where it stands."""
    places = texts.select("row", F.regexp_extract_all("text", F.lit(TERM), F.lit(0)).alias("found"), F.split("text", TERM).alias("gaps"))
    places = places.where(F.size("found") > 0)
    sizes = F.zip_with("found", "gaps", lambda value, gap: F.length(value) + F.length(gap))
    places = places.select("row", "found", F.slice(sizes, F.lit(1), F.size("found")).alias("sizes"))
    for step in _running("sizes"):
        places = places.withColumns(step)
    return (
        places.select("row", F.explode(F.arrays_zip("found", "ends")).alias("word"))
        .where(~F.contains("word.found", F.lit("@")))
        .select(
            "row",
            F.lower("word.found").alias("term"),
            F.col("word.found").alias("value"),
            (F.col("word.ends") - F.length("word.found")).alias("start"),
            F.col("word.ends").alias("end"),
        )
    )


def _terms(text: str) -> Column:
    """The terms of a text, each one once."""
    return F.array_distinct(F.filter(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)), lambda term: ~F.contains(term, F.lit("@"))))


def telling_terms(found: DataFrame, total: int, contexts: int, evidence: float, generalise: float, remove: float) -> DataFrame:
    """The terms that disclose an entity, and whether to ``generalise`` or ``remove`` them, from (row, text, near)."""
    beside = found.select("row", F.explode("near").alias("near")).groupBy("row", "near.entity").agg(F.min("near.context").alias("context"))
    by_entity = (
        beside.groupBy("entity", "context").agg(F.count("*").alias("n"))
        .groupBy("entity").agg(F.sum("n").alias("n_entity"), F.count("*").alias("seen"))
        .where((F.col("seen") >= contexts) & (F.col("n_entity") < total))
    )
    known = beside.join(by_entity.select("entity", "n_entity"), "entity")
    pairs = (
        known.join(found.where(F.size("near") > 0).select("row", "text"), "row")
        .select("entity", "n_entity", "context", F.explode(_terms("text")).alias("term"))
        .groupBy("entity", "term", "context").agg(F.count("*").alias("n"), F.first("n_entity").alias("n_entity"))
        .groupBy("entity", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("seen"), F.first("n_entity").alias("n_entity"))
        .where(F.col("seen") >= contexts)
    )
    frequency = found.select(F.explode(_terms("text")).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    disclosed = F.log2(total * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
    return (
        pairs.join(frequency, "term")
        .select("term", (disclosed / F.log2(total / F.col("n_entity"))).alias("share"), (F.col("n_both") * disclosed).alias("bits"))
        .where((F.col("share") >= generalise) & (F.col("bits") >= evidence))
        .groupBy("term").agg(F.when(F.max("share") >= remove, "remove").otherwise("generalise").alias("kind"))
    )


def personal_data(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    contexts: int = CONTEXTS,
    evidence: float = EVIDENCE,
    generalise: float = GENERALISE,
    remove: float = REMOVE,
) -> DataFrame:
    """Spans of every whole text that hold or disclose personal data.

    One row per row of ``documents``: the key, ``entities`` and ``terms``, both arrays of
    (kind, start, end, value) by kind, then place, in characters with the end exclusive. Kinds are those of
    ``PATTERNS``, and ``generalise`` and ``remove`` for terms: words that disclose at least that share of an entity, with
    ``evidence`` bits of evidence and ``contexts`` different surroundings of the entity or more. Every place of such a
    word is marked, in all documents. Null texts are empty and have none; an empty table gives no rows. Repeated rows are marked
    alike and counted one by one; other columns are ignored.
    """
    spark = documents.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    matched = documents.select(
        F.col(key).alias("id"), content.alias("text"), *(F.regexp_extract_all(content, F.lit(PATTERNS[k]), F.lit(0)).alias(k) for k in KINDS)
    )
    any_match = F.greatest(*(F.size(k) for k in KINDS)) > 0
    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    spans = F.when(any_match, entity_spans(F.col("text"), {k: F.col(k) for k in KINDS})).otherwise(none)

    def near(span: Column) -> Column:
        start = F.greatest(span["start"] - SURROUNDINGS, F.lit(0))
        before = F.substring(F.col("text"), start + 1, span["start"] - start)
        after = F.substring(F.col("text"), span["end"] + 1, F.lit(SURROUNDINGS))
        value = F.when(span["kind"].isin("card", "phone"), _digits(span["value"])).otherwise(F.lower(span["value"]))
        return F.struct(F.concat_ws(":", span["kind"], value).alias("entity"), F.xxhash64(F.lower(before), F.lower(after)).alias("context"))

    folder = run_dir(spark, "personal")
    (
        matched.select(F.monotonically_increasing_id().alias("row"), "id", "text", spans.alias("entities"))
        .select("*", F.transform("entities", near).alias("near"))
        .write.option("compression", "zstd")
        .parquet(f"{folder}/found")
    )
    found = spark.read.parquet(f"{folder}/found")
    # Written, so that Spark knows the size of the table: a small one is sent to all tasks, and no words are shuffled.
    telling_terms(found, found.count(), contexts, evidence, generalise, remove).write.parquet(f"{folder}/terms")
    terms = (
        term_places(found.select("row", "text"))
        .join(spark.read.parquet(f"{folder}/terms"), "term")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end", "value"))).alias("terms"))
    )
    return found.select("row", "id", "entities").join(terms, "row", "left").select(F.col("id").alias(key), "entities", F.coalesce("terms", none).alias("terms"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` without its personal data: entities become ``[kind]``, telling terms ``[term]`` or nothing.

    Of overlapping spans the first one counts, and the later ones only for what lies beyond it.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == "remove", "").when(span["kind"] == "generalise", "[term]").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        parts = F.concat(state["parts"], F.array(before, F.when(span["end"] > state["at"], F.when(span["start"] >= state["at"], mark).otherwise("")).otherwise("")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    return F.aggregate(
        ordered, empty, add, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    )


def personal_data_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """``personal_data`` in counts: the key, a count per kind, ``n_terms``, ``base_sha256`` of the entities and all ``spans`` as text."""
    kinds = F.col("entities.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        key,
        *counts,
        F.size("terms").cast("long").alias("n_terms"),
        F.sha2(span_list(F.col("entities")).cast("binary"), 256).alias("base_sha256"),
        span_list(F.concat("entities", "terms")).alias("spans"),
    )
