"""Token sequences, aligned tokenizers and phrases against plain versions that use the libraries text by text."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from parley.llm import phrases, token_alignment
from parley.llm.harmonic_packing import Sequences, pack_tokens

FOLDER = os.environ["TOKENIZER_DIR"]

# Texts made up for these tests: marks, odd white space, special tokens as text, characters without a piece.
ODD = [None, "", " ", "one", "  two  spaces ", "tab\tand\nline\r\n", "<|endoftext|> a<|endoftext|>b", "é à  x　y", "don't I'm 12", "中文 🙂 \x00 \x7f", "a▁b", "<s> </s> <0x41>"]


def odd_texts(seed: int = 3, n: int = 60) -> list[str | None]:
    pick = random.Random(seed)
    return ODD + ["".join(pick.choice("aé \n\t '.,1<|>▁🙂") for _ in range(pick.randint(0, 60))) for _ in range(n)]


def documents(spark, texts, parts=3):
    """Rows of the texts with null and repeated keys, and columns whose names clash with inner ones."""
    rows = [(None if i % 11 == 5 else i // 2, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, length int").repartition(parts)


@pytest.mark.parametrize("capacity", [64, 2048])
def test_token_sequences_hold_every_token_once(spark, capacity):
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    texts = [*odd_texts(), " ".join(f"word{i}" for i in range(9000))]
    docs = documents(spark, texts)
    rows = pack_tokens(docs, path, 1, capacity).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        size = sum(r.length for r in pieces)
        assert size <= capacity and size & (size - 1) == 0
    wanted, found = defaultdict(list), defaultdict(list)
    for r in docs.collect():
        wanted[r.doc_id].append([*library.encode(r.text or "", add_special_tokens=False).ids, 1])
    for r in rows:
        found[r.doc_id].append(r)
    assert set(found) == set(wanted)
    for key, texts_ids in wanted.items():
        assert sum(r.length for r in found[key]) == sum(map(len, texts_ids))
        for r in found[key]:
            pieces = [ids[r.start : r.start + r.length] for ids in texts_ids if len(ids) == r.doc_tokens]
            assert r.ids_crc32 in {crc32(np.array(ids, "<u4")) for ids in pieces}
        if len(texts_ids) == 1:
            ends = sorted((r.start, r.start + r.length) for r in found[key])
            assert [a for a, _ in ends] == [0, *(b for _, b in ends[:-1])] and ends[-1][1] == len(texts_ids[0])


def test_classes_take_a_fixed_number_of_whole_documents():
    open_ = Sequences(64, 0)
    for i in range(30):
        open_.add(i, np.full([32, 16, 8][i % 3], i, "<u4"))
    sizes = defaultdict(set)
    for _, start, size, _, total, number, _ in open_.out:
        assert start == 0 and size == total
        sizes[number].add(size)
    assert len(sizes) == 5 + 2 + 1 and all(len(s) == 1 for s in sizes.values())


def test_token_sequences_of_nothing(spark):
    docs = documents(spark, ["a"]).where("false")
    assert pack_tokens(docs, f"{FOLDER}/word_bpe_49k.json", 1).collect() == []


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, pieces[: i + 1])) for i in range(len(pieces))]
    return list(zip([0, *ends], ends))


def aligned(texts: list[str | None]) -> list[tuple]:
    """Every pair of tokens compared, with the libraries run on whole texts."""
    a_side, b_side = token_alignment.byte_level_side(f"{FOLDER}/byte_bpe_50k.json"), token_alignment.piece_side(f"{FOLDER}/piece_bpe_32k.model")
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")

    def pieces(side, ids):
        return [side.data[side.starts[i] : side.starts[i] + side.sizes[i]].tobytes() for i in ids]

    found, linked = [], Counter()
    for text in texts:
        a, b = (library.encode(f" {text}", add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        if any(b"".join(pieces(side, ids)) != f" {text}".encode() for side, ids in ((a_side, a), (b_side, b))):
            a, b = [], []
        over_a, over_b = spans(pieces(a_side, a)), spans(pieces(b_side, b))
        links = [(x, y) for x, (s, e) in zip(a, over_a) for y, (t, f) in zip(b, over_b) if s < f and t < e]
        linked.update(links)
        ends = sorted({e for _, e in over_a} & {e for _, e in over_b})
        groups = []
        for low, high in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, over) if low < e <= high) for ids, over in ((a, over_a), (b, over_b))))
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = defaultdict(int)
    for (_, y), n in linked.items():
        best[y] = max(best[y], n)
    return [(a, b, g, len(li), sum(linked[x] == best[x[1]] for x in li), sum(linked[x] for x in li), digest) for a, b, g, li, digest in found]


@pytest.mark.parametrize("block", [1 << 24, 50])
def test_tokens_are_aligned_as_by_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block)
    texts = [*odd_texts(), "The mayor's unbelievable re-election, again", "unbelievable " * 300]
    docs = documents(spark, texts)
    rows = docs.collect()
    found = token_alignment.align_tokens(docs, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model").collect()
    assert Counter(map(tuple, found)) == Counter((r.doc_id, *values) for r, values in zip(rows, aligned([r.text for r in rows])))


def test_alignment_of_nothing(spark):
    docs = documents(spark, ["a"]).where("false")
    assert token_alignment.align_tokens(docs, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model").collect() == []


# --- phrases ------------------------------------------------------------------


def plain_collocations(rows: list[tuple[str | None, str | None]], least: int, share: int, top: int) -> set[tuple]:
    """Every phrase of every piece, counted one by one."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        found = counts[lang or "und"]
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", lowered):
            words = re.findall("[^\\x20\\x09]+", piece)
            found[()] += len(words)
            found.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    result = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + n]: 0 for p in candidates for n in range(2, len(p)) for i in range(len(p) - n + 1)}
        for p, a in candidates.items():
            for part in {p[i : i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)}:
                inside[part] = max(inside[part], a)
        rows_ = []
        for p, a in candidates.items():
            if 100 * inside.get(p, 0) < share * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows_.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows_)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, f[()], -score))
    return result


@pytest.mark.parametrize("chunk", [1 << 20, 40])
def test_collocations_are_those_of_counting_all_phrases(spark, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "SORTED_SUFFIXES", chunk)
    pick = random.Random(5)
    words = ["New", "york", "Ünder", "a", "b.", "c,", "\tthe", "of ", "the\n", "\x00", "x\x0by", "é"]
    texts = [None, "", "...", " \t"] + [" ".join(pick.choice(words[: pick.randint(2, 12)]) for _ in range(pick.randint(1, 40))) for _ in range(300)]
    rows = [(pick.choice(["en", "de", None]), text) for text in texts] + [("en", "in the city of new york today")] * 40
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(5)
    found = phrases.collocations(docs, 12, 80, 50).collect()
    assert {tuple(r) for r in found} == plain_collocations(rows, 12, 80, 50)
    assert phrases.collocations(docs.where("false")).collect() == []
