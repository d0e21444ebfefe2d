"""Near duplicates by SimHash.

A document's fingerprint holds 64 bits; each is the majority of that bit over the hashes of
its shingles. Fingerprints link when at most ``max_bits`` bits differ.

``max_bits`` different bits lie in at most as many of the eight bytes, so two linked
fingerprints share at least ``8 - max_bits`` bytes at the same positions. The inverted
index has an entry for each choice of that many positions and their bytes: fingerprints
that meet in an entry are exactly the pairs that reach this count, and no pair has to be
formed in order to tally it. Within an entry only ``max_bits`` bytes are free, which bounds
its size by ``256 ** max_bits`` however many documents there are. Pairs are then verified
bit by bit, and each entry gives a tree of links for its groups, never all their pairs.
"""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.components import connected_components
from meterbook.sources.sinks import new_work_dir


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The fingerprint of a whole text. A-Z count as lower case; words are split at ASCII
    white space; fewer words than a shingle make one shingle, and none give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), ">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 255):  # so many that their counts fit a byte
        ones += np.add.reduce(np.unpackbits(hashes[k : k + 255].view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every row."""

    def run(batches):
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words, seed) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_tree(values: np.ndarray, free: int, max_bits: int) -> list[tuple[int, int]]:
    """Links ``(value, smallest of its group)`` of distinct unsigned ``values`` that agree
    outside the bits of ``free``; groups are joined by at most ``max_bits`` different bits."""
    if len(values) == 2:
        low, high = sorted(map(int, values))
        return [(high, low)] if (low ^ high).bit_count() <= max_bits else []
    values = np.sort(values)
    bits = [1 << k for k in range(64) if free >> k & 1]
    flips = [sum(c) for n in range(1, max_bits + 1) for c in itertools.combinations(bits, n)]
    pairs = []
    if len(values) * 8 < len(flips):
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
        pairs.append(np.nonzero(np.triu(near, 1)))
    else:
        for flip in flips:
            other = values ^ np.uint64(flip)
            at = np.searchsorted(values, other)
            hit = (values[np.minimum(at, len(values) - 1)] == other) & (other > values)
            pairs.append((np.nonzero(hit)[0], at[hit]))
    low, high = map(np.concatenate, zip(*pairs))
    root = np.arange(len(values))
    while len(low):
        least = np.minimum(root[low], root[high])
        old = root.copy()
        for ends in (low, high):
            np.minimum.at(root, root[ends], least)
            np.minimum.at(root, ends, least)
        root = root[root]
        if (old == root).all():
            break
    return [(int(v), int(values[r])) for k, (v, r) in enumerate(zip(values, root)) if r != k]


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join the distinct fingerprints of ``prints`` into the groups
    that links of at most ``max_bits`` bits make."""
    free = [sum(0xFF << 8 * k for k in c) for c in itertools.combinations(range(8), max_bits)]
    shared = F.array(*(F.struct(F.lit(k).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(_signed(~f & (1 << 64) - 1))).alias("bytes")) for k, f in enumerate(free)))
    # The few bytes of a fingerprint become many entries, so all tasks should share them.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        prints.select("fingerprint").repartition(tasks, "fingerprint").distinct()
        .select("fingerprint", F.explode(shared).alias("entry"))
        .groupBy("entry.positions", "entry.bytes")
        .agg(F.collect_list("fingerprint").alias("met"))
        .where(F.size("met") > 1)
    )

    def links(batches):
        for batch in batches:
            out = []
            for position, met in zip(batch.column(0).to_pylist(), batch.column(1)):
                out += link_tree(met.values.to_numpy().view(np.uint64), free[position], max_bits)
            yield pa.record_batch([pa.array(np.array(c, np.uint64).view(np.int64)) for c in (zip(*out) if out else ([], []))], ["a", "b"])

    return entries.select("positions", "met").mapInArrow(links, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2, seed: int = 42
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links reach,
    for every row. Empty and NULL texts have fingerprint 0 and link like any other. Rows
    with a NULL id get a component, but never name one unless all its ids are NULL.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "simhash")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    rows = stored(fingerprints(docs, id_col, text_col, shingle_words, seed), "fingerprints")
    first = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(fingerprint_links(first, max_bits)).withColumnRenamed("node", "fingerprint")
    member = stored(first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "members")
    component = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(member.join(component, "root").select("fingerprint", "component_id"), "named")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
