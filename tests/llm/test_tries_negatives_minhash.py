"""The tree of shared beginnings, hard negatives and near duplicates against plain versions
on small made-up rows, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterbook.llm import hard_negatives, minhash, queries
from meterbook.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(rows, ids=()):
    talks = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(talks.get(c, []))) for c in {*talks, *ids}}
    members = collections.defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, who in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(who) - 1) * (len(node[-1][1].encode()) if node else 0)
            leaves[node[:depth]] += node not in children
    return {
        (min(who), len(node), min(members[node[:-1]]) if node else None, len(who), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(who) if talks[c] == node).encode()).hexdigest())
        for node, who in members.items()
    }


def test_trie_of_random_conversations(spark):
    # Made-up turns from few words, so that beginnings and whole conversations repeat.
    rnd = random.Random(1)
    rows = [(c * 3000 - 9000, turn if turn else None, rnd.choice(["user", None]), rnd.choice(["a", "bé", "", None]))
            for c in range(60) for turn in range(rnd.randrange(1, 6))]
    rows += [(10, t, "user", "same") for t in range(3)] + [(c, t, "user", "same") for c in range(5000, 5040) for t in range(3)]
    rows += [(None, 1, "user", "no conversation"), (7, 1, "user", "x" * 100_000), (7, 2, "user", "y")]
    ids = [(7,), (8,), (None,)]
    # An extra column with the name of a result column does no harm.
    got = prefix_trie(spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("x")), spark.createDataFrame(ids, "conv_id long"))
    assert {tuple(r) for r in got.collect()} == plain_trie(rows, [7, 8])


def test_trie_of_turns_already_dealt_by_conversation(spark):
    # Made-up turns. They fill several partitions, the ids one: no conversation may be split between them.
    rows = [(c, turn, "user", f"{turn} {c % 3 if turn < 4 else c}") for c in range(400) for turn in range(c % 7)]
    ids = [(c,) for c in range(400)]
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(smallest, "2k")
    try:
        got = prefix_trie(spark.createDataFrame(rows, TURNS).repartition("conv_id"), spark.createDataFrame(ids, "conv_id long")).collect()
    finally:
        spark.conf.unset(smallest)
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_trie(rows, range(400))


def test_trie_without_conversations_is_empty(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def plain_negatives(rows, every):
    held = {}
    for i, e, label in rows:
        if None not in (i, e, label) and all(x is not None and math.isfinite(x) for x in e):
            row = (label, [math.floor(256 * x) for x in e])
            held[i] = min(held.get(i, row), row)
    product = lambda a, b: sum(x * y for x, y in zip(held[a][1], held[b][1]))
    out = set()
    for a in (i for i in held if i % every == 0):
        best = sorted((-product(a, i), i) for i in held if i != a)
        for p, positive in [(-s, i) for s, i in best if held[i][0] == held[a][0]][:5]:
            found = [(-s, i) for s, i in best if held[i][0] != held[a][0] and 50 * p <= 100 * -s <= 95 * p][:3]
            out |= {(a, positive, rank + 1, i, p, s) for rank, (s, i) in enumerate(found)}
    return out


@pytest.mark.parametrize("most_rows", [hard_negatives.MOST_ROWS, 40])
def test_hard_negatives(spark, monkeypatch, most_rows):
    monkeypatch.setattr(hard_negatives, "MOST_ROWS", most_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=8) * 0.5], int(rng.integers(0, 4))) for i in range(300)]
    rows += [(1000 + i, rows[3][1], 1) for i in range(150)]  # one vector very many times
    rows += [(5, rows[0][1], 3), (5, rows[0][1], 3), (2000, None, 1), (2010, [1.0, None] * 4, 1), (2020, [float("nan")] * 8, 1),
             (2030, [float("inf")] * 8, 1), (2040, [1.0] * 8, None), (None, [1.0] * 8, 1), (2050, [0.0] * 8, 1), (2060, [], 2), (2070, [3.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = plain_negatives(rows, 10)
    assert len(want) > 300
    assert {tuple(r) for r in got.collect()} == want


def test_hard_negatives_of_very_large_vectors_are_exact(spark):
    rows = [(0, [1e9, 3.0], 1), (1, [1e9, 5.0], 1), (2, [6e8, 7.0], 2), (3, [6e8, 8.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0, scale=1).collect()}
    assert got == {(0, 1, 1, 3, 10**18 + 15, 6 * 10**17 + 24), (0, 1, 2, 2, 10**18 + 15, 6 * 10**17 + 21)}


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") == 0).count() == 0


def plain_components(rows, percent):
    sets = collections.defaultdict(set)
    sizes = []
    for i, text in rows:
        words = (text or "").encode().lower().split()
        found = frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
        sizes.append((i, len(found)))
        if i is not None:
            sets[i].add(found)
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b
             and any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b])]
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return sorted((i is None, i or 0, n, None if i is None else root[i]) for i, n in sizes)


@pytest.mark.parametrize("block", [None, 6])
def test_near_duplicates_by_shingles(spark, monkeypatch, block):
    if block:  # so small that groups are dealt in blocks
        monkeypatch.setattr(minhash, "MOST_SIGNATURES", block)
        monkeypatch.setattr(minhash, "MOST_SHINGLES", 200 * block)
    # Made-up texts: one with many edited copies, and unrelated ones.
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcdefgh", k=5))
    base = [word() for _ in range(150)]
    rows = []
    for i in range(60):
        copy = list(base)
        for _ in range(rnd.randrange(0, 6)):
            copy[rnd.randrange(len(copy))] = word()
        rows.append((100 + i, " ".join(copy)))
    rows += [(i, " ".join(word() for _ in range(rnd.randrange(1, 60)))) for i in range(40)]
    rows += [(200, rows[0][1].upper()), (201, "\n\t".join(rows[0][1].split())), (202, ""), (203, None), (204, " \n"), (205, "two words"),
             (206, "Two  words"), (205, "two words"), (None, rows[0][1]), (207, " ".join(base * 300))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit(1)).withColumn("part", F.lit(1))
    got = minhash.near_duplicates(table, percent=85).collect()
    assert sorted((r[0] is None, r[0] or 0, r[1], r[2]) for r in got) == plain_components(rows, 85)


def test_near_duplicates_of_nothing(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_documents_report(spark, tmp_dir):
    rows = [(1, "a b c d e f"), (2, "A b c d e f"), (3, None), (4, "x")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    report = queries.similar_documents(spark, tmp_dir)
    assert report.dtypes == [("doc_id", "bigint"), ("n_shingles", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
    assert sorted(map(tuple, report.collect())) == [(1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 1, 4, True)]
