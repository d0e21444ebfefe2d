"""The tree of shared beginnings in a set of conversations.

A node is a distinct sequence of first turns; the conversations that begin with it are its
members. The tree tells how much text a server would save by keeping each beginning once.

Identical conversations collapse into one weighted sequence first, so copies cost nothing
afterwards. All figures of a node's subtree are then plain sums over the sequences that run
through the node: each sequence owns the nodes of which it is the smallest member, and these
are always its last ones, if any. No node gathers its members, and no path is followed from task to task.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.sources.sinks import new_work_dir

ROOT = bytes(16)
STEPS = "conv_id long, depth long, node binary, parent binary, before long, bytes long, last boolean"


def _walk(batches):
    """A row per conversation and depth, from turns in order. A node's key is the digest of
    its parent's key and its last turn, so memory does not grow with a conversation."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                        ("before", pa.int64()), ("bytes", pa.int64()), ("last", pa.bool_())])
    at = None  # the latest step: written once it is known whether another follows

    def table(steps):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*steps), schema)], schema=schema)

    for batch in batches:
        steps = []
        for conv, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn_key", "bytes"))):
            if at is None or at[0] != conv:
                if at is not None:
                    steps.append((*at, True))
                at = (conv, 0, ROOT, None, 0, 0)
            if turn is not None:
                steps.append((*at, False))
                at = (conv, at[1] + 1, hashlib.blake2b(at[2] + turn, digest_size=16).digest(), at[2], at[4] + at[5], size)
        if steps:
            yield table(steps)
    if at is not None:
        yield table([(*at, True)])


def _digests(batches):
    """SHA-256 of each node's texts, which arrive in order, joined by commas."""
    node, state = None, None
    row = lambda: pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if state:
                    yield row()
                node, state = key, hashlib.sha256(text.encode())
            else:
                state.update(b"," + text.encode())
    if state:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``): ``conv_id`` (its smallest member), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` and
    ``ends_sha256``.

    ``saved_tokens`` sums, over the node and all below it, the bytes of the last text times
    the members beyond the first. ``ends_sha256`` is the digest of the ids, in ascending
    order and joined by commas, of the members that end at the node.

    Turns go by ``turn``, NULL first, then by ``role``; rows equal in both follow a digest of
    their text. NULL roles and texts count as empty; repeated rows are turns like any other.
    Rows without ``conv_id`` are left out. ``conversations`` may name further ids: those
    without turns are members of the root alone. Without any conversation there is no row.
    """
    spark, folder = turns.sparkSession, new_work_dir(turns.sparkSession, "trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    keyed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.unhex(F.md5(F.concat(F.md5(role.cast("binary")).cast("binary"), text.cast("binary")))).alias("turn_key"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    if conversations is not None:
        keyed = keyed.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    # Dealt by a hash of the id: for the bare column Spark may trust how the rows already lie and skip
    # the shuffle, then lay them out otherwise while it runs, and tear conversations apart.
    dealt = keyed.where("conv_id IS NOT NULL").repartition(F.xxhash64("conv_id"))
    in_order = dealt.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "turn_key")
    steps = stored(in_order.select("conv_id", "turn_key", "bytes").mapInArrow(_walk, STEPS), "steps")

    # Identical conversations become one sequence, named after the smallest.
    ends = steps.where("last")
    sequences = stored(
        ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first(F.col("before") + F.col("bytes")).alias("total")),
        "sequences",
    )
    walks = stored(steps.join(sequences.select("conv_id"), "conv_id", "left_semi"), "walks")
    nodes = stored(
        walks.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("before").alias("before"),
            F.bool_or(~F.col("last")).alias("continues"),
        ),
        "nodes",
    )
    leaves = sequences.join(nodes.where("continues"), "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_depth"), F.min("before").alias("own_before"))
    weighted = sequences.select("conv_id", "weight", "total").join(owned, "conv_id", "left").join(leaves, "conv_id", "left")

    below = F.col("total") - F.col("before")
    own_below = F.when(F.col("own_depth").isNotNull(), F.col("total") - F.greatest("before", "own_before")).otherwise(0)
    sums = (
        walks.select("conv_id", "node", "depth", "before", "last").join(weighted, "conv_id").groupBy("node").agg(
            F.sum("weight").alias("n_convs"),
            F.count_if(~F.col("last") & (F.col("own_depth") <= F.col("depth") + 1)).alias("n_children"),
            F.count("leaf").alias("n_leaves"),
            F.min_by("own_depth", "conv_id").alias("own_depth"),
            F.sum(F.col("weight") * below - own_below).alias("saved_tokens"),
        )
    )
    # A range of 4,096 ids makes a text of bounded size; the texts of a node follow each other through one digest.
    texts = ends.groupBy("node", F.shiftright("conv_id", 12).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    digests = (
        texts.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(_digests, "node binary, ends_sha256 string")
    )
    known = stored(nodes.join(sums, "node").join(digests, "node", "left"), "known")

    # Only the first node that a sequence owns has a parent with another smallest member.
    # A parent may have very many children: adaptive execution splits such a join.
    parents = known.where("continues").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    first = known.where("depth > 0 AND depth = own_depth").join(parents, "parent", "left")
    inner = known.where("depth > own_depth").withColumn("parent_conv_id", F.col("conv_id"))
    root = known.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return first.unionByName(inner).unionByName(root).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
