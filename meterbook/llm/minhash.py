"""Near duplicates by MinHash: documents whose word shingles overlap almost completely.

A signature holds ``POSITIONS`` numbers of ``BITS`` bits, each the smallest of a different
hash over a document's shingles. Two documents agree in a number about as often as their
shingles overlap, so similar ones differ in few. The numbers are split into ``CHUNKS``. If
two signatures differ in at most ``FARTHEST`` numbers, then some chunk differs in one at most.
Every chunk is therefore filed once for each number that may be wrong, under the others:
all pairs within that distance share an entry.

Entries only tell which documents are worth comparing. Groups of close signatures are then
compared by their full sets of shingles. Both steps give trees of links, never all pairs of a
group, and deal groups that are too large for a task in blocks, of which each two meet.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.components import connected_components
from meterbook.sources.sinks import new_work_dir

CHUNKS, CHUNK, BITS = 8, 5, 14
POSITIONS, FARTHEST = CHUNKS * CHUNK, 2 * CHUNKS - 1
MOST_SIGNATURES, MOST_SHINGLES = 2048, 1 << 20  # in one block of a group

_random = np.random.default_rng(42)
_MULTIPLY = _random.integers(0, 1 << 63, POSITIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_WORD = _random.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, shingle_words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a whole text. A-Z count as lower case; words
    are split at ASCII white space; fewer words than a shingle make one, none give none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = min(shingle_words, len(words))
    joined = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        joined = _mixed(joined + hashes[k : len(words) - n + 1 + k] * _WORD[k % 64])
    return np.unique(joined)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The signature of a set that is not empty."""
    least = [_mixed(shingles * m).min() for m in _MULTIPLY]
    return (_mixed(np.array(least, np.uint64)) >> np.uint64(64 - BITS)).astype(np.uint16)


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``signature`` of every row."""

    def run(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "signature": pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            })

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, n_shingles long, set_key binary, signature binary")


def _entries(batches):
    """Every signature's entries: the chunk, which number may be wrong, and the other four."""
    right = np.array([[k for k in range(CHUNK) if k != wrong] for wrong in range(CHUNK)])
    place = np.arange(CHUNKS * CHUNK, dtype=np.int64) << BITS * (CHUNK - 1)
    for batch in batches:
        found = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK).astype(np.int64)
        key = sum(found[:, :, right[:, k]] << BITS * k for k in range(CHUNK - 1)).reshape(-1, CHUNKS * CHUNK) + place
        yield pa.RecordBatch.from_pydict({"entry": pa.array(key.ravel()), "node": batch.column(0).take(pa.array(np.repeat(np.arange(len(key)), CHUNKS * CHUNK)))})


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each place reaches, after links from ``a`` to ``b``."""
    while len(a):
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root != root[root]).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def _links(nodes: pa.Array, root: np.ndarray) -> pa.RecordBatch:
    linked = np.nonzero(root != np.arange(len(root)))[0]
    return pa.RecordBatch.from_pydict({"a": nodes.take(pa.array(linked)), "b": nodes.take(pa.array(root[linked]))})


def _close_signatures(batches):
    """Trees of links between the signatures of each row's group that differ in few numbers.
    All groups of a batch advance together: each signature meets the one ``step`` places on."""
    for batch in batches:
        groups = batch.column(0)
        sizes = np.diff(groups.offsets.to_numpy())
        members = groups.flatten()
        nodes, prints = members.field("node"), np.frombuffer(b"".join(members.field("signature").to_pylist()), np.uint16).reshape(-1, POSITIONS)
        end, root = np.repeat(np.cumsum(sizes), sizes), np.arange(len(nodes))
        at = np.arange(len(nodes))
        for step in range(1, sizes.max(initial=0)):
            at = at[at + step < end[at]]
            apart = at[root[at] != root[at + step]]
            near = apart[(prints[apart] != prints[apart + step]).sum(1) <= FARTHEST]
            root = _merge(root, near, near + step)
        yield _links(nodes, root)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first set that links reach from each. Sets link when at least ``percent`` of their
    union is shared. A set's shared shingles with all others are counted in one pass."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = owner[np.argsort(token, kind="stable")]
    start = np.cumsum(count) - count
    root, at = np.arange(len(sets)), 0
    for k, size in enumerate(sizes):
        mine = token[at : at + size]
        at += size
        lists = count[mine]
        ends = np.cumsum(lists)
        which = np.arange(ends[-1]) + np.repeat(start[mine] - ends + lists, lists)
        shared = np.bincount(holders[which], minlength=len(sets))
        like = np.nonzero(100 * shared >= percent * (size + sizes - shared))[0]
        like = like[like > k]
        root = _merge(root, np.full(len(like), k), like)
    return root


def _dealt(group: DataFrame, key: str, weight: Column, most: int) -> DataFrame:
    """``group`` with ``part``, so that any two rows of a ``key`` share one. A key has one part
    unless its rows weigh more than ``most``; then its rows go to blocks, and blocks meet in pairs."""
    size = group.groupBy(key).agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks"), F.count("*").alias("members")).where("members > 1")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = group.join(size.drop("members"), key).withColumn("block", block).withColumn("other", other)
    return met.withColumn("part", F.struct(F.least("block", "other"), F.greatest("block", "other"))).drop("blocks", "block", "other")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row: the size of its set of
    shingles, and the smallest id that links of at least ``percent`` shared shingles reach.

    Rows without words link with nothing. Rows that share an id belong together. Rows with a
    NULL id are returned with a NULL component. Links are confirmed on full sets. At a
    similarity of 85%, a pair's signatures are too far apart once in 9,000 times, and rarer
    above; most such pairs are linked through other documents or share an entry all the same.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "minhash")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    kind = docs.schema[id_col].dataType.simpleString()
    rows = stored(signatures(docs, id_col, text_col, shingle_words), "signatures")
    # Equal sets need no comparison: the document with the smallest id stands for them.
    distinct = stored(
        rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")),
        "distinct",
    )
    entries = distinct.select("node", "signature").mapInArrow(_entries, f"entry long, node {kind}")
    met = _dealt(entries, "entry", F.lit(1), MOST_SIGNATURES).join(distinct.select("node", "signature"), "node")
    close = met.groupBy("entry", "part").agg(F.collect_list(F.struct("node", "signature")).alias("members")).select("members")
    coarse = stored(connected_components(close.mapInArrow(_close_signatures, f"a {kind}, b {kind}")), "coarse")

    def full_sets(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle_words).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"root": batch.column("root"), "part": batch.column("part"), "node": batch.column("node"), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    def confirm(batches):
        for batch in batches:
            for group in batch.column(0):
                members = group.values
                lists = members.field("shingles")
                at, values = lists.offsets.to_numpy(), lists.values.to_numpy()
                yield _links(members.field("node"), similar_sets([values[a:b] for a, b in zip(at, at[1:])], percent))

    sized = coarse.join(distinct.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles")), "node")
    parts = _dealt(sized, "root", F.col("n_shingles"), MOST_SHINGLES).select("root", "part", "node")
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text")).where("length(text) > 0")
    part = "struct<a:int,b:int>"
    sets = texts.join(parts, "node").select("root", "part", "node", "text").mapInArrow(full_sets, f"root {kind}, part {part}, node {kind}, shingles array<long>")
    groups = sets.groupBy("root", "part").agg(F.collect_list(F.struct("node", "shingles")).alias("members")).select("members")
    linked = connected_components(groups.mapInArrow(confirm, f"a {kind}, b {kind}"))

    # From each set to its component, named after the smallest id.
    named = stored(distinct.join(linked, "node", "left").select("set_key", F.coalesce("root", "node").alias("component_id")), "named")
    return rows.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
