"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from meterbook.llm import repeated_passages, simhash
from meterbook.llm.components import connected_components


def slow_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(n: int, linked) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        new = [min([root[j] for j in range(n) if linked(i, j)] + [root[i]]) for i in range(n)]
        if new == root:
            break
        root = new
    return root


def test_fingerprints_and_groups_match_brute_force(spark):
    pick = random.Random(3)
    words = [f"w{k}" for k in range(40)]
    texts = [" ".join(pick.choices(words, k=300)) for _ in range(12)]
    for text in texts[:8]:  # near copies, and copies of those
        for _ in range(3):
            parts = text.split()
            parts[pick.randrange(300)] = "changed"
            text = " ".join(parts)
            texts.append(text)
    texts += [texts[0], texts[0].upper(), None, "", " \t\n", "one", "ONE", "one two", "A b c\x1cd e", "É é " * 40, "x " * 3000]
    rows = [(k, t, "other") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = [slow_fingerprint(t) for t in texts]
    roots = reachable(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: (prints[k], roots[k]) for k in range(len(texts))}
    assert len(set(roots)) < len(roots) - 3  # some near copies did link


def test_link_tree_joins_what_all_pairs_join():
    pick = random.Random(5)
    free = 0xFF00FF
    for size in (2, 5, 60, 700):
        values = np.array(sorted({sum(1 << b for b in range(64) if free >> b & 1 and pick.random() < 0.5) for _ in range(size)}), np.uint64)
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
        root = np.arange(len(values))
        while True:
            new = np.where(near, root[None, :], len(values)).min(axis=1)
            if (new == root).all():
                break
            root = new
        want = {(int(v), int(values[r])) for k, (v, r) in enumerate(zip(values, root)) if r != k}
        assert set(simhash.link_tree(values, free, 2)) == want


def test_tables_without_rows_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "q r s t u")], schema)
    assert sorted(r.component_id for r in simhash.near_duplicates(twice).collect()) == [1, 1, 1, 2]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 7 for k in (7, *range(200, 260))}


def without_repeats(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, bytes]]:
    seen, out = set(), {}
    for name, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone[k : k + length] = True
            seen.add(data[k : k + length])
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out[name] = (runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeated_passages_match_brute_force(spark):
    pick = random.Random(11)
    letters = lambda n: "".join(pick.choices("abcdé \n", k=n))
    shared, common = letters(180), letters(90)
    rows = [(k, letters(pick.randrange(300)) + shared[pick.randrange(60) :] + letters(40) + common + letters(pick.randrange(50))) for k in range(1, 30)]
    rows += [(40, "ab" * 400), (41, "x" * 350), (42, "x" * 99), (43, None), (44, ""), (45, shared * 3), (46, rows[0][1]), (47, "é" * 120)]
    pick.shuffle(rows)
    docs = spark.createDataFrame([(a, b, 0) for a, b in rows], "doc_id long, text string, spans int")
    found = {r.doc_id: (len(r.spans), bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()}
    want = without_repeats(rows, 100)
    assert {k: (n, hashlib.sha256(t).hexdigest()) for k, (n, t) in found.items()} == {k: (n, hashlib.sha256(t).hexdigest()) for k, (n, t) in want.items()}
    assert want[46] == (1, b"")


def test_a_common_line_between_different_texts(spark):
    pick = random.Random(12)
    letters = lambda n: "".join(pick.choices("abcd \n", k=n))
    line = letters(150)
    rows = [(k, letters(200) + line[pick.randrange(40) :] + letters(200)) for k in range(60)] + [(60, line * 3), (61, letters(90))]
    rows.append((62, rows[3][1]))
    want = {k: (n, t) for k, (n, t) in without_repeats(rows, 100).items()}
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (len(r.spans or ()), bytes(r.kept)) for r in found} == want


@pytest.mark.parametrize("length", [33, 64, 250])
def test_repeats_of_other_lengths(spark, length):
    pick = random.Random(length)
    letters = lambda n: "".join(pick.choices("ab", k=n))
    line = letters(400)
    rows = [(k, letters(90) + line[pick.randrange(150) : 400 - pick.randrange(150)] + letters(90)) for k in range(40)]
    want = {k: (n, t) for k, (n, t) in without_repeats(rows, length).items()}
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=length).collect()
    assert {r.doc_id: (len(r.spans or ()), bytes(r.kept)) for r in found} == want


def test_rows_of_a_round_grow_with_the_contexts(spark):
    """A line in every document: ten times the documents make ten times the rows, not more."""
    pick = random.Random(13)
    letters = lambda n: bytes(pick.choices(range(256), k=n))
    line = letters(100)
    made = []
    for n in (20, 200):
        pieces = [(7, k, (k, 0), 0, 0, bytearray(letters(29) + bytes([k]) + line + bytes([k]) + letters(37))) for k in range(n)]
        contexts = spark.createDataFrame(pieces, "anchor long, content long, first struct<id: long, at: long>, left int, low int, piece binary")
        made.append(0)
        for size in repeated_passages._range_sizes(69):
            contexts = repeated_passages.settle_ranges(contexts, size, 100)
            made[-1] += contexts.count()
            contexts = contexts.where("split")
    assert made[0] > 20 and made[1] <= 11 * made[0]


def test_no_text_has_no_repeats(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
