"""Exact copies, near copies and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from parley.llm.exact_duplicates import exact_duplicates
from parley.llm.near_duplicates import compare, multisets, near_duplicates, signatures
from parley.llm.repeated_passages import neighbour_matches, remove_repeats, repeats_digest, suffix_order

SCHEMA = "doc_id long, text string, keep_id string, id int"


def documents(spark, rows):
    """Rows of (doc_id, text) with two more columns whose names clash with results and inner names."""
    return spark.createDataFrame([(key, text, "x", 1) for key, text in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("table_bytes", [1, 1 << 25])
def test_exact_groups(spark, table_bytes):
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, "a "), (None, "a"), (None, "only"), (7, "é" * 50_000), (7, "é" * 50_000)]
    rows += [(100 + i, "hot") for i in range(300)]
    found = exact_duplicates(documents(spark, rows), table_bytes=table_bytes).collect()
    groups = {}
    for key, text in rows:
        groups.setdefault(text or "", []).append(key)
    expected = Counter()
    for text, keys in groups.items():
        keep = max((k for k in keys if k is not None), default=None)
        for key in keys:
            expected[key, keep, len(keys), key == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, found)) == expected


def test_empty_tables(spark):
    empty = documents(spark, [])
    for operator in (exact_duplicates, near_duplicates, remove_repeats):
        assert operator(empty).collect() == []


def shingle_counts(text, size=5):
    words = (text or "").split()
    return Counter(tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))) if words else Counter()


def near_classes(rows, threshold=0.8):
    """Smallest id of each document's class, from all pairs."""
    counts = {key: shingle_counts(text) for key, text in rows}
    label = {key: key for key in counts}

    def root(key):
        return key if label[key] == key else root(label[key])

    for a, b in combinations(counts, 2):
        both = sum((counts[a] & counts[b]).values())
        if both and both / (sum(counts[a].values()) + sum(counts[b].values()) - both) >= threshold:
            low, high = sorted((root(a), root(b)))
            label[high] = low
    return {key: root(key) for key in counts}


def edited(words, edits, random_):
    words = list(words)
    for place in random_.sample(range(len(words)), edits):
        words[place] = f"x{random_.randrange(10**9)}"
    return words


def test_near_classes_match_all_pairs(spark):
    random_ = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, "!!"), (4, "one two"), (5, "one two"), (6, "one two three")]
    original = random_.choices(vocabulary, k=150)
    for i in range(120):  # edited copies of one text, most of them no match for each other
        rows.append((1000 + i, " ".join(edited(original, random_.choice([0, 1, 2, 2, 3, 4]), random_))))
    for i in range(60):
        words = random_.choices(vocabulary, k=random_.choice([5, 40, 200]))
        rows += [(2000 + 2 * i, " ".join(words)), (2001 + 2 * i, " ".join(edited(words, len(words) // 60, random_)))]
    found = near_duplicates(documents(spark, rows)).collect()
    expected = near_classes(rows)
    sizes = Counter(expected.values())
    assert {r.doc_id: (r.class_id, r.class_size, r.kept) for r in found} == {
        key: (label, sizes[label], key == label) for key, label in expected.items()
    }


def test_links_within_a_family_of_unlike_variants(spark):
    random_ = random.Random(11)
    fixed = [[f"f{i}x{j}" for j in range(9)] for i in range(14)]
    rows = []
    for key in range(400):  # made-up form letters: 14 slots, each filled from a list of three
        rows.append((key, " ".join(" ".join([*part, f"s{i}v{random_.randrange(3)}"]) for i, part in enumerate(fixed))))
    expected = near_classes(rows)
    assert 300 < len(set(expected.values())) < 380
    found = near_duplicates(documents(spark, rows), bands=6, rows=1)  # few and large buckets
    assert {r.doc_id: r.class_id for r in found.collect()} == expected


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (1, text), (2, text), (2, text), (None, None)]
    found = Counter(map(tuple, near_duplicates(documents(spark, rows)).collect()))
    assert found == Counter({(None, None, 2, True): 2, (1, 1, 3, True): 1, (2, 1, 3, False): 2})


def test_signatures_estimate_weighted_similarity():
    random_ = random.Random(5)
    errors = []
    for _ in range(40):
        words = [f"w{random_.randrange(10**9)}" for _ in range(200)]
        other = edited(words, random_.randrange(10), random_) + words[:10] * random_.randrange(8)
        pair = pa.array([" ".join(words + words[:10] * 3), " ".join(other)])
        one, two = signatures(*multisets(pair, 5), 2, 2000)
        errors.append(np.mean(one == two) - compare(pair[:1], pair[1:]).similarity[0])
    assert max(map(abs, errors)) < 0.06
    assert abs(np.mean(errors)) < 0.01


def without_repeats(rows, length):
    """Bytes, removed bytes, removed runs and digest of each document, by looking up all its strings."""
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for start in range(len(data) - length + 1):
            string = data[start : start + length]
            first[string] = min(first.get(string, key), key)
    found = {}
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first[data[start : start + length]] < key:
                gone[start : start + length] = b"\1" * length
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        runs = sum(1 for i, out in enumerate(gone) if out and not (i and gone[i - 1]))
        found[key] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return found


@pytest.mark.parametrize("length", [20, 50])
def test_repeats_match_brute_force(spark, length):
    random_ = random.Random(length)
    rows = [(10**6, "a" * 500), (10**6 + 1, "a" * 300 + "b"), (10**6 + 2, None), (10**6 + 3, "ab" * 400), (10**6 + 4, "a" * 49)]
    for key in range(250):
        text = "".join(random_.choices("ab é", k=random_.randrange(120)))
        if key and random_.random() < 0.6:
            other = random_.choice(rows)[1] or ""
            start = random_.randrange(len(other) + 1)
            text = text[:30] + other[start : start + random_.randrange(20, 200)] + text[30:]
        rows.append((key, text))
    rows += [(2000 + key, rows[key % 7][1]) for key in range(60)]  # whole copies, some of them of texts that repeat themselves
    found = repeats_digest(remove_repeats(documents(spark, rows), length=length)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == without_repeats(rows, length)


def test_documents_without_id_stay_whole(spark):
    text = "the same sentence again and again, long enough to be a passage"
    found = remove_repeats(documents(spark, [(None, text), (2, text), (3, text), (3, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed, len(r.kept)) for r in found) == [
        (0, 0, len(text)), (2, 0, len(text)), (3, len(text), 0), (3, len(text), 0),
    ]


@pytest.mark.parametrize("text", [b"", b"a", b"banana", b"aaaaaaaaaaaaaaaaaaaaaaaa", b"abcabcabcabd" * 9])
def test_suffix_order_and_matches(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_order(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = neighbour_matches(data, order)
    for before, after in zip(order, order[1:]):
        same = 0
        while max(before, after) + same < len(text) and text[before + same] == text[after + same]:
            same += 1
        assert shared[after] == same
