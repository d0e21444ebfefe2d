"""A text quality classifier fitted on graded ratings.

One weight vector over hashed text features is shared by all grades; ordered thresholds cut
its score into them (a cumulative-link model with logistic link). So a text has an expected
grade, and for every grade the probability of reaching it, by which texts are selected.
"""

import re
import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(rb"[a-z\x80-\xff]+")
CAPITALS = re.compile(r"\b[^\W\d_a-z]{2,}\b")
MARKS = [c for c in string.punctuation if c not in ".,'-"]


def text_features(text: str | None, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a whole text and their values: 1 for each different word in it and
    for each stem (a word's first four or five bytes, as inflected forms share them), and,
    per word of the text, how often each mark, words in capitals and words that repeat the one before occur."""
    text = text or ""
    words = WORD.findall(text.lower().encode("utf-8", "surrogatepass"))
    different = set(words)
    n = len(words) + 1
    shares = {f"mark {c}": text.count(c) / n for c in MARKS} | {"capitals": len(CAPITALS.findall(text)) / n, "repeats": sum(map(eq, words, words[1:])) / n}
    present = [*different, *{b"4" + w[:4] for w in different}, *{b"5" + w[:5] for w in different}]
    names = [*present, *(k.encode() for k, v in shares.items() if v)]
    values = np.ones(len(names), np.float32)
    values[len(present) :] = [10 * min(v, 1) for v in shares.values() if v]
    return np.fromiter(map(crc32, names), np.int64, len(names)) % buckets, values


@dataclass
class OrdinalModel:
    """``weights`` by feature and the thresholds between grades 0, 1, 2 and so on."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, pairs: Sequence[tuple[np.ndarray, np.ndarray]], grades: Iterable[int], buckets: int = 1 << 18, least_z: float = 5.0, penalty: float = 1.0, steps: int = 150) -> "OrdinalModel":
        """``pairs`` has each text's features and their values. The fit is the maximum
        likelihood with a ridge penalty, over the features whose texts' mean grade
        is at least ``least_z`` standard errors away from that of all texts. Words that say
        nothing would otherwise add up in long texts."""
        grades = np.array(list(grades), np.int64)
        row = np.repeat(np.arange(len(pairs), dtype=np.int32), [len(f) for f, _ in pairs])
        feature, value = (np.concatenate(c) if pairs else np.zeros(0) for c in (list(zip(*pairs)) or [[], []]))
        feature = feature.astype(np.int32)
        count = np.bincount(feature, minlength=buckets)
        away = np.bincount(feature, (grades - grades.mean())[row], buckets) if len(grades) else np.zeros(buckets)
        used = np.flatnonzero(np.abs(away) >= least_z * np.maximum(grades.std(), 1e-9) * np.sqrt(np.maximum(count, 1))) if len(grades) else np.zeros(0, int)
        telling = np.isin(feature, used)
        row, value, column = row[telling], value[telling], np.searchsorted(used, feature[telling])
        top = int(grades.max(initial=1))
        shares = np.cumsum(np.bincount(grades, minlength=top + 1) + 1.0)[:-1] / (len(grades) + top + 1)
        start = np.log(shares / (1 - shares))
        # Parameters: weights, the first threshold, and the logarithms of the gaps.
        x = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
        first, second = np.zeros_like(x), np.zeros_like(x)
        sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -35, 35)))
        for step in range(1, steps + 1 if len(grades) else 1):  # Adam
            w, gaps = x[: len(used)], np.exp(x[len(used) + 1 :])
            cuts = x[len(used)] + np.concatenate([[0], np.cumsum(gaps)])
            score = np.bincount(row, value * w[column], len(grades))
            ends = np.concatenate([[-np.inf], cuts, [np.inf]])
            below, above = sigmoid(ends[grades] - score), sigmoid(ends[grades + 1] - score)
            mass = np.maximum(above - below, 1e-12)
            slope_cut = np.zeros(top + 2)
            np.add.at(slope_cut, grades + 1, -above * (1 - above) / mass)
            np.add.at(slope_cut, grades, below * (1 - below) / mass)
            tails = np.cumsum(slope_cut[1:-1][::-1])[::-1]  # each gap moves all later cuts
            slope = np.concatenate([np.bincount(column, value * (1 - above - below)[row], len(used)) + penalty * w, tails[:1], tails[1:] * gaps])
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            x -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights = np.zeros(buckets, np.float32)
        weights[used] = x[: len(used)]
        return cls(weights, x[len(used)] + np.concatenate([[0], np.cumsum(np.exp(x[len(used) + 1 :]))]))

    def reach(self, texts: Iterable[str | None]) -> np.ndarray:
        """A row per text: the probabilities of reaching grade 1, 2 and so on."""
        found = (text_features(t, len(self.weights)) for t in texts)
        scores = np.array([self.weights[f] @ v for f, v in found])
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -35, 35)))


def fit_on_ratings(
    docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", sample: int = 10_000, buckets: int = 1 << 18
) -> OrdinalModel:
    """A model fitted on at most about ``sample`` rated documents, picked by hash of the id.
    ``ratings`` has the id and the grade, from 0; rows without a grade teach nothing. Texts
    stay in the tasks: each sends at most ``buckets`` features, however long it is."""

    @F.pandas_udf("struct<features: binary, values: binary>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            features, values = text_features(text, buckets)
            different, place = np.unique(features, return_inverse=True)
            out.append((different.astype(np.int32).tobytes(), np.bincount(place, values, len(different)).astype(np.float32).tobytes()))
        return pd.DataFrame(out, columns=["features", "values"])

    rated = ratings.where(F.col(grade_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(grade_col).alias("grade"))
    share = sample / max(sample, rated.count())
    picked = rated.where(F.pmod(F.xxhash64("id"), F.lit(1 << 32)) < int(share * (1 << 32)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, "id").select("id", "grade", hashed("text").alias("hashed"))
    pairs, grades = [], []
    for row in sorted(rows.collect()):  # sorted here, as Spark would hash the texts twice for it
        pairs.append((np.frombuffer(row["hashed"]["features"], np.int32), np.frombuffer(row["hashed"]["values"], np.float32)))
        grades.append(row["grade"])
    return OrdinalModel.fit(pairs, grades, buckets)


def rating_function(spark: SparkSession, model: OrdinalModel) -> Callable[[str], Column]:
    """A function from a text column to the struct of ``expected_grade`` and ``reaches``, the
    probability of each grade from 1 or a better one. A NULL text is rated as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<expected_grade: double, reaches: array<double>>")
    def rate(texts: pd.Series) -> pd.DataFrame:
        reach = shared.value.reach(texts) if len(texts) else np.zeros((0, 1))
        return pd.DataFrame({"expected_grade": reach.sum(axis=1), "reaches": list(reach)})

    return rate


def score_quality(docs: DataFrame, model: OrdinalModel, text_col: str = "text", rating_col: str = "rating") -> DataFrame:
    """``docs`` with the ratings of ``rating_function`` as ``rating_col``, which takes the
    place of a column of that name."""
    return docs.withColumn(rating_col, rating_function(docs.sparkSession, model)(text_col))


def keep_likely(docs: DataFrame, model: OrdinalModel, grade: int, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with their own columns, whose text reaches ``grade`` with a
    probability of at least ``least``. All rows stay if no rating reached that grade."""
    rate = rating_function(docs.sparkSession, model)
    return docs.where(F.coalesce(F.get(rate(text_col)["reaches"], F.lit(grade - 1)) >= least, F.lit(True)))
