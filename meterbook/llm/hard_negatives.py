"""Hard negatives for training embedding models: rows of another label that score nearly as
well as true matches.

Scores are inner products of vectors rounded to integers, so ranks are exact. Few pairs are
scored, though. Every row is stored under its nearest of some reference directions, with its
angle to it. Angles obey the triangle inequality: from an anchor's angle to the same direction
follows an interval for the angle between both, and with their norms one for their score.
Rows lie sorted by angle in windows, and only windows whose interval reaches the scores in
demand are scored.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.sources.sinks import new_work_dir

EXACT = 2.0**53  # inner products below this are exact in double precision
SLACK = 1e-6  # more than the rounding errors of an angle change its cosine
WINDOW = 128  # rows whose scores are bounded together
MOST_ROWS = 8192  # rows, and anchors, that meet in one group of a task


def usable_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id``, ``label`` and ``q``, the components times ``scale`` rounded down. Rows
    with any NULL or a component that is not finite are left out. Of rows with the same
    ``vec_id`` the smallest by label and vector counts. Short vectors end in zeros."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    scaled = vectors.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double") * scale).alias("q"))
    whole = scaled.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("q", finite))
    rounded = whole.select("vec_id", F.struct("label", F.transform("q", lambda x: F.rint(x - F.pmod(x, F.lit(1.0)))).alias("q")).alias("row"))
    return rounded.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(column, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _angles(q: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to every reference direction. A zero vector scores 0 at any angle."""
    most = np.maximum(np.abs(q).max(1, initial=0), 1)
    short = q / most[:, None]
    norms = np.sqrt((short * short).sum(1))
    return norms * most, np.arccos(np.clip(short @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def _bounds(angle, near, far, small, large):
    """Least and greatest score per unit of an anchor's norm, of rows whose angle to a direction
    is between ``near`` and ``far`` and whose norm is between ``small`` and ``large``; ``angle``
    is the anchor's."""
    least = np.maximum(np.maximum(near - angle, angle - far), 0)
    turned = np.where((angle + near <= np.pi) & (angle + far >= np.pi), np.pi, np.maximum(np.minimum(angle + near, 2 * np.pi - angle - near), np.minimum(angle + far, 2 * np.pi - angle - far)))
    high, low = np.cos(least) + SLACK, np.cos(turned) - SLACK
    return np.minimum(low * small, low * large), np.maximum(high * small, high * large)


def _scores(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Integer inner products; those beyond a long become the nearest long."""
    if largest < EXACT:
        return a @ b.T
    exact = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(exact, -(2**63) + 1, 2**63 - 1)


def _best(scores: np.ndarray, allowed: np.ndarray, k: int):
    """Places (anchor, row) of the ``k`` best allowed scores of every anchor; of equal scores the first."""
    left = np.where(allowed, scores, -np.inf) if scores.dtype != object else np.where(allowed, scores, -(2**64))
    lowest = -np.inf if scores.dtype != object else -(2**64)
    every = np.arange(len(left))
    for _ in range(min(k, left.shape[1])):
        at = left.argmax(1)
        found = left[every, at] > lowest
        if not found.any():
            return
        yield every[found], at[found]
        left[every, at] = lowest


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best rows of every key with their ``rank``; equal scores go by ``vec_id``."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
    least: int = 50, most: int = 95, scale: float = 256, references: int = 32,
) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``, ``label``) that the condition
    ``anchors`` on ``vec_id`` picks, and each of its ``positives`` best rows of the same
    label: the best ``negatives`` rows of other labels that score between ``least`` and
    ``most`` percent of the positive. Equal scores go by ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Positives without such a row, or with a score under 0, give none.
    ``usable_vectors`` tells what becomes of odd rows; without usable rows there is no result.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "negatives")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    rows = stored(usable_vectors(vectors, scale), "usable")
    width = rows.agg(F.max(F.size("q"))).first()[0] or 0
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not width:
        return spark.createDataFrame([], result)
    rows = rows.withColumn("q", F.concat("q", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("q"))))
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("q").limit(references).collect()
    directions = np.array([r["q"] for r in picked])
    directions /= np.maximum(np.abs(directions).max(1), 1)[:, None]
    directions /= np.maximum(np.sqrt((directions**2).sum(1)), 1e-300)[:, None]

    def place(batches):
        for batch in batches:
            norms, angles = _angles(_matrix(batch.column("q"), width), directions)
            cell = angles.argmin(1)
            more = {"cell": pa.array(cell.astype(np.int32)), "angle": pa.array(angles[np.arange(len(cell)), cell]), "norm": pa.array(norms)}
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in ("vec_id", "label", "q")} | more)

    label = rows.schema["label"].dataType.simpleString()
    placed = stored(rows.mapInArrow(place, f"vec_id long, label {label}, q array<double>, cell int, angle double, norm double"), "placed")

    # A cell has one row here, so this stays as small as the number of directions.
    cells = np.zeros((len(directions), 6))
    for r in placed.groupBy("cell").agg(F.min("angle"), F.max("angle"), F.min("norm"), F.max("norm"), F.count("*")).collect():
        cells[r[0]] = tuple(r)[1:] + (1,)
    slices = np.ceil(cells[:, 4] / MOST_ROWS).astype(int)
    is_anchor = placed.where(anchors)
    blocks = -(-is_anchor.count() // MOST_ROWS)
    own_slice = F.pmod(F.xxhash64("vec_id"), F.array(*map(F.lit, map(int, slices)))[F.col("cell")]).cast("int")
    dealt = placed.withColumn("slice", own_slice).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks - 1, 0)))))

    def aim(home: bool):
        """Send anchors to the cells that may hold scores from ``low`` to ``high``: the
        anchor's own, or all others."""

        def run(batches):
            for batch in batches:
                norms, angles = _angles(_matrix(batch.column("q"), width), directions)
                own = np.arange(len(directions)) == angles.argmin(1)[:, None]
                below, above = _bounds(angles, *cells.T[:4])
                low, high = (batch.column(c).to_numpy(zero_copy_only=False)[:, None] for c in ("low", "high"))
                reached = (above * norms[:, None] >= low) & (below * norms[:, None] <= high) & (cells[:, 5] > 0)
                at, cell = np.nonzero(own if home else reached & ~own if home is False else reached)
                at, cell = np.repeat(at, slices[cell]), np.repeat(cell, slices[cell])
                start = np.r_[True, (at[1:] != at[:-1]) | (cell[1:] != cell[:-1])] if len(at) else np.zeros(0, bool)
                place = np.arange(len(at))
                part = place - np.maximum.accumulate(np.where(start, place, 0))
                sent = batch.take(pa.array(at))
                more = {"cell": pa.array(cell.astype(np.int32)), "slice": pa.array(part.astype(np.int32)), "to_angle": pa.array(angles[at, cell]), "norm": pa.array(norms[at])}
                yield pa.RecordBatch.from_pydict({n: sent.column(n) for n in sent.schema.names} | more)

        return run

    def meet(asked: DataFrame, home: bool | None, choose, columns: str) -> DataFrame:
        """Score the anchors ``asked`` against the windows they may find something in.
        ``choose`` takes the anchors, scores and rows of a window, and gives what to keep."""
        names = [c.split()[0] for c in columns.split(", ")]

        def score(rows: pa.Table, asking: pa.Table) -> pa.Table:
            found = []
            if rows.num_rows and asking.num_rows:
                rows = rows.sort_by("angle")
                get = lambda t, c: t.column(c).to_numpy()
                q, want = _matrix(rows.column("q"), width), _matrix(asking.column("q"), width)
                ids, labels, angle, norm = (get(rows, c) for c in ("vec_id", "label", "angle", "norm"))
                for k in range(0, len(q), WINDOW):
                    w = slice(k, k + WINDOW)
                    below, above = _bounds(get(asking, "to_angle"), angle[w][0], angle[w][-1], norm[w].min(), norm[w].max())
                    reached = (above * get(asking, "norm") >= get(asking, "low")) & (below * get(asking, "norm") <= get(asking, "high"))
                    if reached.any():
                        who, order = np.nonzero(reached)[0], k + np.argsort(ids[w])
                        scores = _scores(want[who], q[order], get(asking, "norm").max() * norm[w].max() * 2)
                        found += choose(asking.take(pa.array(who)), scores, ids[order], labels[order])
            parts = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
            return pa.table({n: pa.array(p.astype(np.int64)) for n, p in zip(names, parts)})

        kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in asked.schema if f.name != "norm")
        block = F.pmod(F.xxhash64("anchor_id"), F.lit(max(blocks, 1))).cast("int")
        sent = asked.mapInArrow(aim(home), f"{kind}, cell int, slice int, to_angle double, norm double").withColumn("block", block)
        key = ["cell", "slice", "block"]
        return dealt.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(score, columns)

    def same_label(asking, scores, ids, labels):
        column = lambda c: asking.column(c).to_numpy()[:, None]
        allowed = (column("label") == labels) & (column("anchor_id") != ids) & (scores >= column("low"))
        return [(column("anchor_id")[a, 0], ids[r], scores[a, r]) for a, r in _best(scores, allowed, positives)]

    def other_label(asking, scores, ids, labels):
        out, other = [], asking.column("label").to_numpy()[:, None] != labels
        anchor, pairs = asking.column("anchor_id").to_numpy(), asking.column("positives").to_pylist()
        for j in range(max(map(len, pairs))):
            has = np.array([len(p) > j for p in pairs])
            positive = np.array([p[j]["vec_id"] if len(p) > j else 0 for p in pairs])
            goal = np.array([p[j]["score"] if len(p) > j else 0 for p in pairs], scores.dtype if scores.dtype == object else np.int64)
            wide = scores if scores.dtype == object or np.abs(scores).max() < 2**53 else scores.astype(object)
            allowed = other & has[:, None] & (least * goal[:, None] <= 100 * wide) & (100 * wide <= most * goal[:, None])
            out += [(anchor[a], positive[a], goal[a], ids[r], scores[a, r]) for a, r in _best(scores, allowed.astype(bool), negatives)]
        return out

    # The anchor's own cell gives scores that its positives reach at least; other cells must reach them too.
    asked = is_anchor.select(F.col("vec_id").alias("anchor_id"), "label", "q")
    anywhere = asked.withColumn("low", F.lit(float("-inf"))).withColumn("high", F.lit(float("inf")))
    pair = "anchor_id long, vec_id long, score long"
    near = stored(_ranked(meet(anywhere, True, same_label, pair), positives, "anchor_id").drop("rank"), "near")
    reach = near.groupBy("anchor_id").agg(F.when(F.count("*") >= positives, F.min("score")).cast("double").alias("reached"))
    further = anywhere.join(reach, "anchor_id", "left").select("anchor_id", "label", "q", F.coalesce("reached", "low").alias("low"), "high")
    matches = _ranked(near.unionByName(meet(further, False, same_label, pair)), positives, "anchor_id").where("score >= 0")
    listed = stored(matches.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")), "positives")

    percent = lambda score, p: score.cast("double") * p / 100
    sought = asked.join(listed, "anchor_id").withColumn("low", percent(F.array_min("positives.score"), least) - 1).withColumn("high", percent(F.array_max("positives.score"), most) + 1)
    kept = meet(sought, None, other_label, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return _ranked(kept, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
