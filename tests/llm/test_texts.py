"""Personal data, token counts, page texts, benchmark matches, quality, languages and packing."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parley.llm import jobs
from parley.llm.decontamination import benchmark_matches, match_digest
from parley.llm.languages import label_languages, learn_languages
from parley.llm.line_quality import keep_good, learn_quality, score_quality
from parley.llm.packing import pack_documents
from parley.llm.page_text import is_article, main_text, page_texts
from parley.llm.personal_data import personal_data, personal_data_digest, sanitised, span_list
from parley.llm.token_counts import merges, text_tokens, token_counts

# All addresses and numbers in these tests are made up.


def documents(spark, rows):
    """Rows of (doc_id, text) with more columns, whose names clash with inner ones."""
    return spark.createDataFrame([(key, text, "x", 1) for key, text in rows], "doc_id long, text string, spans string, id int").repartition(3)


# --- personal data ----------------------------------------------------------

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append(f"{kind}:{match.start()}:{match.end()}")
    return ",".join(found)


def test_entities_match_plain_patterns(spark):
    random_ = random.Random(2)
    rows = [(i, "".join(random_.choices("0011223456789..@@+--  ()aé😀_", k=random_.randrange(80)))) for i in range(1500)]
    for i in range(200):
        digits = random_.choices("0123456789", k=random_.choice([15, 16, 17, 19, 20]))
        digits[-1] = next(d for d in "0123456789" if luhn(digits[:-1] + [d]))
        rows.append((5000 + i, "x " + "".join(d + random_.choice(["", "", " ", "-"]) for d in digits) + random_.choice(["", " 1", "  2", "."])))
    rows += [(9000, None), (9001, ""), (9002, "1" * 50_000), (9003, "a." * 25_000), (9004, "000001.2.3.4 1.2.3.999"), (9004, "000001.2.3.4 1.2.3.999")]
    found = personal_data_digest(personal_data(documents(spark, rows))).collect()
    expected = Counter((key, hashlib.sha256(plain_spans(text).encode()).hexdigest()) for key, text in rows)
    assert Counter((r.doc_id, r.base_sha256) for r in found) == expected


def plain_terms(rows):
    """Spans of telling terms by counting every pair of a mail address and a word."""
    words = re.compile(r"[^\W_]*[^\W\d_][^\W_]*")
    mail = re.compile(PLAIN["email"])
    texts = [mail.sub(lambda m: "@" * len(m[0]), text or "") for _, text in rows]
    terms = [{word.lower() for word in words.findall(text)} for text in texts]
    holders, around = defaultdict(set), {}
    for i, (_, text) in enumerate(rows):
        for match in mail.finditer(text or ""):
            holders[match[0].lower()].add(i)
            around.setdefault((match[0].lower(), i), []).append((text[max(match.start() - 60, 0) : match.start()], text[match.end() : match.end() + 60]))
    n_term, kinds = Counter(term for found in terms for term in found), {}
    for entity, having in holders.items():
        for term in set().union(*(terms[i] for i in having)):
            both = [i for i in having if term in terms[i]]
            bits = math.log2(len(rows) * len(both) / (n_term[term] * len(having)))
            share = bits / math.log2(len(rows) / len(having))
            if len({around[entity, i][0] for i in both}) >= 3 and bits * len(both) >= 20 and share >= 0.7:
                kinds[term] = "remove" if share >= 0.9 or kinds.get(term) == "remove" else "generalise"
    marked = [sorted((kinds[m[0].lower()], m.start(), m.end()) for m in words.finditer(text) if m[0].lower() in kinds) for text in texts]
    return Counter((key, ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)) for (key, _), spans in zip(rows, marked))


def test_telling_terms_are_marked_everywhere(spark):
    random_ = random.Random(4)
    plain = [f"w{i}" for i in range(40)]

    def words(size):
        return " ".join(random_.choices(plain, k=size))

    rows = [(i, f"{words(9)} {i} mail boss@corp.example {words(600)} Zorblax {words(3)} quill, zorblax.") for i in range(8)]
    rows += [(20 + i, f"{words(5)} 😀 quill {words(2)}") for i in range(8)]  # terms without the entity
    rows += [(100 + i, words(12)) for i in range(400)]
    rows += [(600 + i, "call quixy at quix@mail.example") for i in range(9)]  # copies of one context prove nothing
    rows += [(700, None), (701, ""), (702, "zorblaxes _zorblax_ zorblax@x.example ZORBLAX"), (702, "zorblaxes _zorblax_ zorblax@x.example ZORBLAX")]
    docs = documents(spark, rows)
    found = personal_data(docs)
    expected = plain_terms(rows)
    assert sum("remove" in spans and "generalise" in spans for _, spans in expected) == 8
    spans = found.select("doc_id", span_list(F.col("terms"))).collect()
    assert Counter(map(tuple, spans)) == expected
    text = docs.select("doc_id", "text").join(found, "doc_id").where("doc_id = 702")
    assert text.select(sanitised(F.col("text"), F.concat("entities", "terms"))).first()[0] == "zorblaxes __ [email] "
    assert personal_data(docs.limit(0)).collect() == []


# --- tokens -------------------------------------------------------------------


def test_token_counts_match_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    random_ = random.Random(1)
    texts = ["".join(random_.choices("aaabbb  \t\n▁éß日本語😀thein 0123<s>", k=random_.randrange(60))) for _ in range(2000)]
    texts += ["a" * k for k in range(80)] + [" " * k for k in range(80)] + ["</s>", "<unk>", "<0x0A>", "\x00", "the" * 2000]
    assert text_tokens(merges(path), pa.array(texts), {}).tolist() == [len(ids) for ids in model.encode(texts)]
    found = token_counts(documents(spark, [(1, "one two"), (None, None), (2, ""), (2, ""), (3, "word " * 5000)]), path).collect()
    expected = {text: len(model.encode(text)) for text in ("one two", "word " * 5000)}
    assert Counter(map(tuple, found)) == Counter(
        [(1, 7, expected["one two"], False), (None, 0, 0, False), (2, 0, 0, False), (2, 0, 0, False), (3, 25_000, expected["word " * 5000], True)]
    )


# --- pages -------------------------------------------------------------------

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head><body>
<header><p>Site name</p></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="cookie-notice"><p>We use cookies on this site.</p></div>
<article><h1>The  title</h1><p>First &amp; <b>bold</b>\n text<br>here.<p>A <a href="x">link</a> in it.</p>
<aside>Read this too</aside><form><p>Your mail</p><input></form></article>
<section id="comments"><article><p>Nice post, I liked it very much indeed.</p></article></section>
<div class="ad">Buy now</div><!-- <p>hidden</p> --><footer>&copy; site</footer></body></html>"""


def test_article_text():
    assert main_text(PAGE) == "The title\n\nFirst & bold text here.\n\nA link in it."
    assert main_text(None) == main_text("") == main_text("<nav><a>x</a></nav>") == ""
    long_ = "word " * 60
    assert main_text(f"<div>{long_}</div><div><a>one</a> <a>two</a></div>") == long_.strip()


@pytest.mark.parametrize(
    "page",
    [
        '<body class="single has-sidebar"><article>{}</article></body>',
        '<html class="no-banner"><body id="menu"><article class="post comments-open tag-share">{}</article></body></html>',
        '<body><div class="wrap with-sidebar"><main class="login search">{}</main></div></body>',
    ],
)
def test_layout_names_do_not_hide_the_article(page):
    inner = '<p>The text.</p><article class="comment"><p>Nice post.</p></article><div class="share-buttons"><p>Share</p></div>'
    assert main_text(page.format(inner)) == "The text."


WORDS = " ".join(["word"] * 40)


@pytest.mark.parametrize(
    "rest",
    [
        "<footer><p>{}</p></footer>",
        "<aside><p>{}</p></aside>",
        '<div class="siteFooter"><p>{}</p></div>',
        '<div class="cookie-notice"><p>{}</p></div>',
        '<div class="c-comments__list"><div class="comment-body"><p>{}</p></div></div>',
        '<form class="contact"><p>{}</p></form>',
        '<div hidden><p>{}</p></div>',
    ],
)
@pytest.mark.parametrize("size", [1, 40, 2000])
def test_long_sections_beside_the_article_stay_out(rest, size):
    text = rest.format(" ".join(["other"] * size))
    page = f"<body>{text}<article><h1>Title</h1><p>{WORDS}</p>{text}<p>End.</p></article>{text}</body>"
    assert main_text(page) == f"Title\n\n{WORDS}\n\nEnd."


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ("<p>One <svg/> two.</p>", "One two."),
        ("<p>One <svg><title>icon</title><text>x</text></svg>two.</p>", "One two."),
        ("<p>So <math><mi>a</mi><mo>=</mo><mn>1</mn></math> holds.</p>", "So a=1 holds."),
        ('<section class="related-work"><p>Others did this.</p></section>', "Others did this."),
        ('<section title="the hidden truth" class="cookie-recipes"><p>Bake.</p></section>', "Bake."),
        ('<div class="article-header"><h1>Title</h1></div>', "Title"),
        ('<p title="5" tall">High.</p>', "High."),
        ("<p>1 < 2 and <my-term>this</my-term>.</p>", "1 < 2 and this."),
    ],
)
def test_nothing_inside_the_article_is_lost(part, text):
    assert main_text(f"<nav><a href=x>x</a></nav><article><p>Before.</p>{part}<p>After.</p></article>") == f"Before.\n\n{text}\n\nAfter."
    assert main_text(f'<form id="page"><article>{part}</article></form>') == text


def test_known_sections_decide_whatever_their_words_and_links():
    words, links = (0, 1, 9, 33, 36, 45, 90, 900), (0.0, 0.3, 0.7, 1.0)
    for row in itertools.product(words[1:], links, words, links, words, links):
        assert is_article((*row, 1)) and not is_article((*row, -1))


def test_words_and_links_decide_without_section_names():
    menu = "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(6))
    page = f"<div><ul>{menu}</ul></div><div><h1>The title</h1><p>{WORDS}</p><p>{WORDS}</p></div><div><a href=x>Imprint</a></div><div>All rights reserved.</div>"
    assert main_text(page) == f"The title\n\n{WORDS}\n\n{WORDS}"


def test_very_long_and_broken_pages():
    assert main_text(f"<article><p>{'word ' * 200_000}</p></article>") == ("word " * 200_000).strip()
    for part in ("<a ", '<a b="', "<!", "</div>", "<div>", "<button>"):
        assert main_text(f"<article><p>Text.</p></article>{part * 20_000}").startswith("Text.")


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 1), (1, "u", PAGE, 1), (None, None, None, 1)], "page_id long, url string, html string, text int")
    text = main_text(PAGE)
    assert Counter(map(tuple, page_texts(pages).collect())) == Counter({(1, "u", text, len(text)): 2, (None, None, "", 0): 1})
    assert page_texts(pages.limit(0)).collect() == []


# --- benchmark ----------------------------------------------------------------

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_matches(text, items, width):
    found, hit, own = set(), set(), words(text)
    for name, item in items:
        test = words(item)
        size = min(width, len(test))
        windows = {tuple(test[i : i + size]) for i in range(len(test) - size + 1)} if test else set()
        for start in range(len(own) - size + 1):
            if tuple(own[start : start + size]) in windows:
                hit |= set(range(start, start + size))
                found.add(name)
    return sorted(hit), found


@pytest.mark.parametrize("block_bytes", [1 << 24, 150])
def test_matches_equal_brute_force(spark, block_bytes):
    random_ = random.Random(3)
    text = lambda most: " ".join(random_.choices(["a", "B", "Cé", "d1", "e"], k=random_.randrange(most)))
    rows = [(i, text(60)) for i in range(300)] + [(900, None), (901, "")]
    items = [(i, text(12)) for i in range(12)] + [(50, None), (51, "?!")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(documents(spark, rows), tests, width=4, block_bytes=block_bytes)
    named = [(str(name), item) for name, item in items]
    expected = {key: plain_matches(t, named, 4) for key, t in rows}
    assert {r.doc_id: (r.hits, set(r["items"])) for r in found.collect()} == expected
    digest = {r.doc_id: tuple(r)[1:] for r in match_digest(found).collect()}
    for key, t in rows:
        hits, names = expected[key]
        code = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert digest[key] == (len(words(t)), len(hits), len(names), code, bool(hits))


@pytest.mark.parametrize("block_bytes", [1 << 24, 150])
def test_matches_of_rows_without_own_id(spark, block_bytes):
    rows = [(None, "one two three"), (None, "clean"), (None, "clean"), (7, "six seven eight"), (7, "clean too"), (7, "clean too")]
    items = [(1, "one two three"), (1, "one two three"), (1, "two three"), (2, "seven eight"), (3, "x y z")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(documents(spark, rows), tests, width=2, block_bytes=block_bytes).collect()
    assert Counter((r.doc_id, r.n_words, tuple(r.hits), tuple(r["items"])) for r in found) == Counter(
        [(None, 3, (0, 1, 2), ("1",)), (None, 1, (), ()), (None, 1, (), ()), (7, 3, (1, 2), ("2",)), (7, 2, (), ()), (7, 2, (), ())]
    )


def test_matches_with_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert not benchmark_matches(documents(spark, [(1, "a b c")]), none).first().contaminated
    assert benchmark_matches(documents(spark, []), none).collect() == []


# --- learned models -------------------------------------------------------------


def test_quality_held_out(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scored = jobs.quality_scores(spark, f"{data_dir}/sf0.01").where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in scored) / len(scored) > 0.95
    good = [r for r in scored if r.quality == 1]
    assert sum(r.predicted for r in good) / len(good) > 0.98


def test_quality_of_odd_rows(spark):
    docs = documents(spark, [(1, "A fine sentence of words.\nAnother one."), (2, "@@ ## $$ %%\n&& ** !!"), (3, None), (3, None), (None, "\n\n")])
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (None, 1), (7, None)], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    scores = score_quality(docs, model).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    by_key = {r.doc_id: r.score for r in scores}
    assert by_key[1] > 0.5 > by_key[2]
    assert keep_good(docs, model).columns == docs.columns
    untaught = learn_quality(docs, labels.where("false"))
    assert {r.score for r in score_quality(docs, untaught).collect()} == {0.5}
    assert score_quality(docs.where("false"), model).collect() == []


def test_languages_held_out(spark, data_dir):
    spoken = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = jobs.languages(spark, f"{data_dir}/sf0.01").where("held_out").join(spoken, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.98


def test_language_spans(spark):
    english, german, russian = "the cat and the other dog with them ", "der Hund und die schöne Katze nicht ", "кошка и собака вместе дома "
    rows = [(i, text * 5, lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de"), (russian, "ru")])]
    taught = spark.createDataFrame([*rows, (8, None, "en"), (9, "x", None), (None, "x", "fr")], "doc_id long, text string, lang string")
    known = learn_languages(taught)
    mixed = english * 3 + german * 2 + russian
    found = {r.doc_id: r for r in label_languages(documents(spark, [(1, mixed), (2, None), (3, "12 … 34"), (4, "")]), known).collect()}
    assert [s.lang for s in found[1].spans] == ["en", "de", "ru"]
    assert found[1].lang_pred == "en" and 0.3 < found[1].score < 0.7
    assert all(found[key].lang_pred == "und" and found[key].score == 0 and not found[key].spans for key in (2, 3, 4))
    nothing = learn_languages(taught.where("false"))
    assert label_languages(documents(spark, [(1, mixed)]), nothing).first().lang_pred == "und"


# --- packing --------------------------------------------------------------------


def test_near_copies_are_packed_apart(spark, scratch_dir):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words[:i], "changed", *words[i + 1 :]]), f"s{i}") for i in (0, 1, 98, 99)] + [(200, "!!", "a"), (201, "!!", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r.sequence_id for r in jobs.packed_sequences(spark, scratch_dir).collect()}
    assert len({found[key] for key in (0, 1, 98, 99)}) == 4 and found[200] != found[201]


def test_packing_keeps_every_document_and_rule(spark):
    random_ = random.Random(9)
    rows = [(i, random_.randrange(0, 260), "hot" if i % 3 else f"s{i % 40}", random_.randrange(400)) for i in range(3000)]
    rows += [(None, 10, None, None), (4000, None, "s", 1), (4001, -5, "s", 1), (4002, 10, None, None), (4002, 10, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, size int, source string, cluster long")
    found = pack_documents(docs, "size", "cluster", 100).collect()
    lengths, spans, members = Counter(), defaultdict(list), defaultdict(list)
    source = {key: (s, c) for key, _, s, c in rows}
    for r in found:
        lengths[r.doc_id] += r.length
        if r.sequence_id is not None:
            spans[r.sequence_id].append((r.start, r.start + r.length))
            members[r.sequence_id].append(source[r.doc_id])
    expected = Counter()
    for key, size, _, _ in rows:
        expected[key] += max(size or 0, 0)
    assert lengths == expected
    for taken in spans.values():
        taken.sort()
        assert taken[-1][1] <= 100 and all(a[1] <= b[0] for a, b in zip(taken, taken[1:]))
    for held in members.values():
        assert max(Counter(s for s, _ in held if s).values(), default=0) <= 2
        assert max(Counter(c for _, c in held if c is not None).values(), default=0) <= 1
    assert pack_documents(docs.where("false"), "size", "cluster", 100).collect() == []
