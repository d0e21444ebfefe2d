"""Removing passages that occurred before, down to the byte.

A byte goes if it lies in a string of ``length`` bytes that starts somewhere earlier in the
collection. Comparing a string from every byte with all others would take many times the
space of the collection, so strings are compared many at a time.

Texts are cut in a way that depends only on the text nearby: the anchor of a window of
``length`` bytes is its sub-string of ``GRAM`` bytes with the least hash. Equal windows have
equal anchors at equal places. Consecutive windows with one anchor make a context of under
``2 * length`` bytes, and windows can only be equal in contexts that line up at one anchor.
A filter of fixed size leaves out most anchors that occur once. Another tells which have
different contexts: only those need their bytes, as equal contexts repeat the first of them.

The windows of a context are then settled in a few rounds, a range of them at a time. All
windows of a range share the bytes in its middle. A range whose middle no other context has
holds nothing repeated; if all contexts with that middle agree on the whole range, all but
the first repeat it; otherwise the range is split for the next round, down to single
windows. Rounds only count and take minima by key, so a line found in every document needs
no more memory than a rare one, and each context makes a bounded number of rows.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.sources.sinks import new_work_dir

GRAM = 32
PLACE_BITS = 28
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
FILTER_BITS = 1 << 27  # 16 MB
SPLIT = 6  # ranges that a range is split into


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def anchors(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Hash and place of each anchor, the first and last start of its windows, and a hash
    of its context."""
    n = len(data) - GRAM + 1
    width = length - GRAM + 1
    if n < width:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))
    one, none = np.ones(1, np.uint64), np.zeros(1, np.uint64)
    powers = np.cumprod(np.concatenate([one, np.full(len(data) - 1, BASE)]))
    back = np.cumprod(np.concatenate([one, np.full(n - 1, INVERSE)]))
    sums = np.concatenate([none, np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + one) * powers)])
    hashes = _mixed((sums[GRAM:] - sums[:-GRAM]) * back)
    # Order by hash, then place, in one number; then the least of every window.
    least = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(n, dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: n - width + 1], least[width - span :][: n - width + 1])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    place = (least[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    last = np.concatenate([first[1:], [len(least)]]) - 1
    return hashes[place], place, first, last, _mixed((sums[last + length] - sums[first]) * back[first])


def _anchor_filters(rows: DataFrame, length: int) -> np.ndarray:
    """Two filters with a bit per hash value, in words of 64: set for anchors that occur
    twice or more, and for those with different contexts."""

    def hashes(batches):
        for batch in batches:
            found = [anchors(t.as_py(), length)[::4] for t in batch.column("data")]
            yield pa.record_batch([pa.array(np.concatenate([np.zeros(0, np.uint64), *c]).view(np.int64)) for c in (zip(*found) if found else ((), ()))], ["anchor", "context"])

    each = rows.select("data").mapInArrow(hashes, "anchor long, context long").groupBy("anchor")
    repeated = each.agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("varied")).where("n > 1")
    spot = F.pmod("anchor", F.lit(FILTER_BITS))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))
    words = repeated.select(F.shiftright(spot, 6).alias("word"), flag.alias("repeated"), F.when(F.col("varied"), flag).otherwise(F.lit(0)).alias("varied"))
    found = words.groupBy("word").agg(F.bit_or("repeated").alias("repeated"), F.bit_or("varied").alias("varied")).toArrow()
    out = np.zeros((2, FILTER_BITS // 64), np.uint64)
    for bits, name in zip(out, ("repeated", "varied")):
        bits[found.column("word").to_numpy()] = found.column(name).to_numpy().view(np.uint64)
    return out


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    spot = hashes % np.uint64(FILTER_BITS)
    return (bits[spot >> np.uint64(6)] >> (spot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _range_sizes(windows: int) -> list[int]:
    """How many windows the ranges of each round span at most; the last round's have one."""
    sizes = [1]
    while sizes[0] * SPLIT < windows:
        sizes.insert(0, sizes[0] * SPLIT)
    return sizes


def settle_ranges(contexts: DataFrame, size: int, length: int) -> DataFrame:
    """One round. ``contexts`` has the bytes ``piece`` of the windows that start at the
    places ``low`` and on, counted from a common origin for each anchor. Each range of
    ``size`` places gives a row if it is ``repeated`` or must be ``split``."""
    high = F.col("low") + F.octet_length("piece") - length
    start = F.col("range") * size
    end = F.least(start + size - 1, F.lit(length - GRAM))
    low = F.greatest("low", start)
    ranges = contexts.select("*", F.explode(F.sequence(F.floor(F.col("low") / size).cast("int"), F.floor(high / size).cast("int"))).alias("range")).select(
        "anchor", "content", "first", "left", "range",
        low.alias("low"),
        F.substring("piece", low - F.col("low") + 1, F.least(high, end) - low + length).alias("piece"),
    )
    middle = F.substring("piece", end - F.col("low") + 1, start + length - end)
    # Two hashes with different seeds: equal only for equal bytes, in a collection of any size.
    keyed = ranges.withColumns({"one": F.xxhash64(middle), "two": F.xxhash64(F.lit(1), middle)})
    whole = F.xxhash64("low", "piece")
    met = keyed.groupBy("range", "one", "two").agg(F.min("first").alias("owner"), (F.min(whole) == F.max(whole)).alias("alike"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keyed.join(met, ["range", "one", "two"]).select(
        "anchor", "content", "first", "left", "low",
        (F.col("low") + F.octet_length("piece") - length).alias("high"),
        (F.col("alike") & (F.col("first") != F.col("owner"))).alias("repeated"),
        (~F.col("alike")).alias("split"),
        F.when(~F.col("alike"), F.col("piece")).alias("piece"),
    ).where("repeated OR split")


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """``id``, ``version`` (a hash of the text) and ``spans``, the bytes of each text that a
    string of ``length`` bytes covers which also starts earlier: in a smaller id, or before
    in the same text. Texts without an id are left out."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "passages")
    rows = docs.where(F.col(id_col).isNotNull() & (F.octet_length(text_col) >= length)).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).cast("binary").alias("data")
    )
    known = spark.sparkContext.broadcast(_anchor_filters(rows, length))
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            out = []
            for name, version, data in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = data.as_py()
                hashes, place, first, last, _ = anchors(data, length)
                repeated, varied = (_holds(bits, hashes) for bits in known.value)
                for k in np.flatnonzero(repeated):
                    a, z = int(first[k]), int(last[k]) + length
                    context = data[a:z]
                    content = int.from_bytes(xxhash.xxh64_digest(context), "big", signed=True)
                    out.append((name, version, int(hashes[k].view(np.int64)), content, length - GRAM - int(place[k]) + a, a, z - a, context if varied[k] else None))
            if out:
                kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array([x.as_py() for x in c] if k < 2 else c, t) for k, (c, t) in enumerate(zip(zip(*out), kinds))]
                yield pa.record_batch(columns, ["id", "version", "anchor", "content", "left", "at", "size", "context"])

    contexts = os.path.join(folder, "contexts")
    schema = f"id {kind}, version long, anchor long, content long, left int, at long, size long, context binary"
    rows.mapInArrow(cut, schema).write.option("compression", "zstd").parquet(contexts)
    held = spark.read.parquet(contexts)
    # Copies of a context count once, so a passage with very many copies stays small.
    different = held.where("context IS NOT NULL").groupBy("anchor", "left", "content", "context").agg(F.min(F.struct("id", "at")).alias("first"))
    open_ranges = different.select("anchor", "content", "first", "left", F.col("left").alias("low"), F.col("context").alias("piece"))
    rounds = []
    for size in _range_sizes(length - GRAM + 1):
        rounds.append(os.path.join(folder, f"ranges_of_{size}"))
        settle_ranges(open_ranges, size, length).write.option("compression", "zstd").parquet(rounds[-1])
        open_ranges = spark.read.parquet(rounds[-1]).where("split")
    run = F.struct((F.col("low") - F.col("left")).alias("first"), (F.col("high") - F.col("left")).alias("last"))
    runs = spark.read.parquet(*rounds).where("repeated").groupBy("anchor", "content").agg(F.collect_list(run).alias("runs"))
    firsts = held.groupBy("anchor", "content").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
    firsts.join(runs, ["anchor", "content"], "left").where("n > 1 OR runs IS NOT NULL").drop("n").write.parquet(os.path.join(folder, "settled"))
    settled = spark.read.parquet(os.path.join(folder, "settled"))
    own = (F.col("id") == F.col("first.id")) & (F.col("at") == F.col("first.at"))
    spans = held.select("id", "version", "anchor", "content", "at", "size").join(settled, ["anchor", "content"]).select(
        "id",
        "version",
        F.explode(
            F.when(own, F.transform("runs", lambda r: F.struct((F.col("at") + r["first"]).alias("start"), (F.col("at") + r["last"] + length).alias("end"))))
            .otherwise(F.array(F.struct(F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end"))))
        ).alias("span"),
    )
    return spans.groupBy("id", "version").agg(F.sort_array(F.collect_set("span")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """A row per row of ``docs``: its id, ``n_bytes`` of the text, the removed ``spans`` as
    maximal runs, and ``kept``, the bytes that are left, joined. A NULL text is empty."""
    repeats = find_repeats(docs, id_col, text_col, length)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    joined = rows.join(repeats.withColumnRenamed("id", "doc_id"), ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    kind = docs.schema[id_col].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches):
        for batch in batches:
            sizes, runs, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, merged, parts, at = text.as_py().encode("utf-8", "surrogatepass"), [], [], 0
                for s in spans.as_py() or ():
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(s)
                for s in merged:
                    parts.append(data[at : s["start"]])
                    at = s["end"]
                sizes.append(len(data))
                runs.append(merged)
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
