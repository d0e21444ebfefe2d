"""Connected components of a link table, by rounds of star joins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.sources.sinks import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``links``
    (columns ``a`` and ``b``, any order, repeats and loops allowed).

    Each round points every node's larger neighbours, then its smaller ones, at its
    smallest neighbour. Paths at least halve, so the rounds grow with the logarithm of the
    longest path. Each round is a table in the session's shared folder: the plan stays
    short, and a lost executor costs no more than a part of one round.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m"))

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    before, n = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before, n = state, n + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(smallest(both), "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"), F.col("a").alias("centre"))
        edges = larger.where("a > centre").select("a", "b").distinct()
        down = edges.join(smallest(edges), "a")
        edges = stored(down.where("b != m").select("b", "m").union(down.select("a", "m")).toDF("a", "b").distinct(), str(n))
