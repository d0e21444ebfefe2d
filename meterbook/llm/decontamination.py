"""Finding benchmark passages in documents, also when they were edited.

Texts are compared as sequences of words. A random walk over a window repeats each word a
random number of times (the CGK embedding), and two windows at a small edit distance then
differ in few places. So sampled places of the walk serve as hash keys: windows that an
item's keys hit are candidates, and the exact edit distance decides.

Windows are as long as the items. Only windows that could reach the allowed distance are
walked: k edits leave all but 2k of an item's pairs of neighbouring words, so a window
with fewer pairs of the items of its length cannot match.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

WORD = re.compile(r"\w+")
STEPS = 3  # of the walk, per word


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def walk(windows: np.ndarray, seed: int, places: list[int]) -> list[np.ndarray]:
    """The CGK embedding of each row of word ids, at ``places`` of its ``STEPS`` per word.
    At each place the walk notes its word and then, by a random bit of place and word,
    stays or goes on; past the end it notes 0."""
    rows, length = windows.shape
    words = np.zeros((rows, length + 1), np.uint64)
    words[:, :length] = windows
    salts = np.random.default_rng(seed).integers(1, 1 << 63, STEPS * length, np.uint64) | np.uint64(1)
    at = np.arange(rows) * (length + 1)
    end, noted = at + length, {}
    for place, salt in enumerate(salts[: max(places) + 1]):
        word = words.ravel().take(at)
        if place in places:
            noted[place] = word.copy()
        word += np.uint64(1)
        word *= salt
        word >>= np.uint64(63)
        at += word.view(np.int64)
        np.minimum(at, end, out=at)
    return [noted[p] for p in places]


def sampled_keys(windows: np.ndarray, repeat: int, samples: int) -> np.ndarray:
    """One hash key per window: a mix of ``samples`` places of the walk of this ``repeat``."""
    places = np.random.default_rng(1_000_003 + repeat).choice(STEPS * windows.shape[1], samples, replace=False)
    key = np.zeros(len(windows), np.uint64)
    for words in walk(windows, repeat, places.tolist()):
        key = (key ^ words) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key


def passage_distance(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """The fewest word edits that turn ``item`` into some part of ``region``, and where
    that part starts and ends."""
    n = len(region)
    cost, start = np.zeros(n + 1, np.int64), np.arange(n + 1)
    for k, word in enumerate(item, 1):
        swap = cost[:-1] + (region != word)
        drop = cost[1:] + 1
        new = np.concatenate([[k], np.minimum(swap, drop)])
        origin = np.concatenate([[0], np.where(swap <= drop, start[:-1], start[1:])])
        # A word more in the region costs one from the place before: the best of all places
        # to the left is a running minimum of cost less place.
        left = np.minimum.accumulate(new - np.arange(n + 1))
        source = np.maximum.accumulate(np.where(new - np.arange(n + 1) == left, np.arange(n + 1), 0))
        cost, start = left + np.arange(n + 1), origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


@dataclass
class PassageIndex:
    """Items by the keys of their walks, for each length of window.

    Walks are added per length until edited copies of the items, at the largest allowed
    distance, are hit with probability ``recall``. Where ``most_repeats`` walks do not reach
    it, the length has no tables: its items are compared with every place that shares enough
    neighbouring words.
    """

    edits: float = 0.2
    recall: float = 0.95
    samples: int = 2
    most_repeats: int = 64
    vocabulary: dict[str, int] = field(default_factory=dict)
    items: dict[int, list[tuple[object, np.ndarray]]] = field(default_factory=lambda: defaultdict(list))
    tables: dict[int, list[dict[int, list[int]]]] = field(default_factory=dict)
    pairs: np.ndarray | None = None  # of neighbouring words, sorted
    used_by: dict[int, np.ndarray] = field(default_factory=dict)  # by length: which pairs its items have

    @classmethod
    def build(cls, items: Iterable[tuple[object, str | None]], min_words: int = 8, **options) -> PassageIndex:
        self = cls(**options)
        for name, text in items:
            words = words_of(text)
            if len(words) >= min_words:
                ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32)
                self.items[len(ids)].append((name, ids))
        pairs = [self.pair_keys(ids) for group in self.items.values() for _, ids in group]
        self.pairs = np.unique(np.concatenate([np.zeros(1, np.int64), *pairs]))
        for length, group in self.items.items():
            texts = np.stack([ids for _, ids in group])
            self.used_by[length] = np.isin(self.pairs, np.concatenate([self.pair_keys(ids) for ids in texts]))
            copies = np.concatenate([self._edited(texts, seed) for seed in range(max(1, 64 // len(texts)))])
            found, tables = np.zeros(len(copies), bool), []
            while len(tables) < self.most_repeats and found.mean() < self.recall:
                keys = sampled_keys(texts, len(tables), self.samples)
                found |= sampled_keys(copies, len(tables), self.samples) == np.resize(keys, len(copies))
                table = defaultdict(list)
                for k, key in enumerate(keys.tolist()):
                    table[key].append(k)
                tables.append(dict(table))
            self.tables[length] = tables if found.mean() >= self.recall else []
        return self

    def pair_keys(self, ids: np.ndarray) -> np.ndarray:
        """A key for each word and the next; 0 if the benchmark lacks one of them."""
        return np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1].astype(np.int64) * (len(self.vocabulary) + 1) + ids[1:], 0)

    def _edited(self, texts: np.ndarray, seed: int) -> np.ndarray:
        """Each text after the largest allowed number of random edits, cut to its length."""
        random, length = np.random.default_rng(seed), texts.shape[1]
        out = np.zeros_like(texts)
        for row, text in zip(out, texts):
            words = text.tolist()
            for kind in random.integers(0, 3, int(self.edits * length)):
                at = int(random.integers(0, len(words)))
                words[at : at + (kind != 0)] = [0] * int(kind != 1)  # put in, take out, replace
            row[: len(words)] = words[:length]
        return out

    @staticmethod
    def _starts(pairs: np.ndarray, length: int, needed: int) -> np.ndarray:
        """Where windows of ``length`` words start that hold ``needed`` of the places ``pairs``."""
        if len(pairs) < needed:
            return pairs[:0]
        first, last = pairs[: len(pairs) - needed + 1], pairs[needed - 1 :]
        close = last - first < length - 1
        low, high = np.maximum(last[close] - length + 2, 0), first[close]
        low = np.maximum(low, np.concatenate([[0], high[:-1] + 1])[: len(low)])  # ranges overlap
        sizes = high - low + 1
        return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def _candidates(self, length: int, windows: np.ndarray) -> Iterator[tuple[np.ndarray, Iterable[int]]]:
        """Positions in ``windows``, and the items of ``length`` words they may hold."""
        if not self.tables[length]:
            yield np.arange(len(windows)), range(len(self.items[length]))
        for repeat, table in enumerate(self.tables[length]):
            hashed = sampled_keys(windows, repeat, self.samples)
            keys_of_items = np.sort(np.fromiter(table, np.uint64))
            nearest = keys_of_items[np.minimum(np.searchsorted(keys_of_items, hashed), len(table) - 1)]
            for key in np.unique(hashed[hashed == nearest]):
                yield np.flatnonzero(hashed == key), table[int(key)]

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, object, int, int, int]]:
        """``(text, item, edits, first word, word after the last)`` of each item that one
        of ``texts`` contains, at its best place. Texts are given by their position."""
        found = [np.array(list(map(self.vocabulary.get, words_of(t), itertools.repeat(0))), np.int32) for t in texts]
        # Zeros at the end: a last passage may be short of a window by the allowed edits.
        ids = np.concatenate([*found, np.zeros(max(self.items, default=0), np.int32)])
        bounds = np.cumsum([0, *map(len, found)])
        keys = self.pair_keys(ids)
        paired = np.flatnonzero(keys)
        which = np.minimum(np.searchsorted(self.pairs, keys[paired]), len(self.pairs) - 1)
        known = self.pairs[which] == keys[paired]
        paired, which = paired[known], which[known]
        pair_at = np.zeros(len(keys), np.int32)  # 0 is no pair of the benchmark
        pair_at[paired] = which
        marked = np.zeros(len(self.pairs), bool)
        for length, group in self.items.items():
            allowed = int(self.edits * length)
            starts = self._starts(paired[self.used_by[length][which]], length, max(1, length - 1 - 2 * allowed))
            windows = np.lib.stride_tricks.sliding_window_view(ids, length)[starts]
            next_pairs = np.lib.stride_tricks.sliding_window_view(pair_at, length - 1)
            hits = defaultdict(set)
            for same, items in self._candidates(length, windows) if len(starts) else ():
                for item in items:
                    own = np.searchsorted(self.pairs, np.unique(self.pair_keys(group[item][1])))
                    marked[own] = True
                    close = starts[same][marked[next_pairs[starts[same]]].sum(axis=1) >= len(own) - 2 * allowed]
                    held = np.sort(next_pairs[close], axis=1)
                    shared = marked[held]
                    shared[:, 1:] &= held[:, 1:] != held[:, :-1]  # a repeated pair counts once
                    marked[own] = False
                    for at in close[shared.sum(axis=1) >= len(own) - 2 * allowed].tolist():
                        hits[int(np.searchsorted(bounds, at, "right")) - 1, item].add(at)
            for (text, item), places in hits.items():
                if text == len(texts):
                    continue
                first, last, best, compared = *bounds[text : text + 2].tolist(), None, -1
                for at in sorted(places):
                    if at < compared:
                        continue
                    low, compared = max(first, at - allowed), at + length
                    edits, start, end = passage_distance(group[item][1], ids[low : min(last, compared + length + allowed)])
                    if edits <= allowed and (best is None or edits < best[0]):
                        best = (edits, low + start - first, low + end - first)
                if best:
                    yield text, group[item][0], *best


def _blocks(benchmark: DataFrame, item_col: str, item_text_col: str, size: int, min_words: int, **options) -> Iterator[PassageIndex]:
    items = benchmark.select(item_col, item_text_col).toLocalIterator()
    while block := list(itertools.islice(items, size)):
        yield PassageIndex.build(map(tuple, block), min_words, **options)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    edits: float = 0.2,
    recall: float = 0.95,
    min_words: int = 8,
    block_items: int = 5_000,
) -> DataFrame:
    """A row per document row and benchmark item it contains: both ids, the word edits
    between item and passage, and the passage's first word and the word after its last.

    ``edits`` is the allowed distance as a share of the item's words. Items of fewer than
    ``min_words`` words say too little to prove a leak and are left out; NULL and empty
    texts contain nothing. Items are sent to the tasks in blocks of ``block_items``, with
    one pass over the documents for each, so a benchmark of any size fits.
    """
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("item_id", benchmark.schema[item_col].dataType)]
        + [T.StructField(n, T.LongType()) for n in ("edits", "start_word", "end_word")]
    )
    spark, found = docs.sparkSession, docs.sparkSession.createDataFrame([], schema)
    kinds = [to_arrow_type(f.dataType) for f in schema[1:]]
    for index in _blocks(benchmark, item_col, item_text_col, block_items, min_words, edits=edits, recall=recall):
        shared = spark.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            for batch in batches:
                for k in range(0, batch.num_rows, 500):
                    part = batch.slice(k, 500)
                    if rows := list(shared.value.search(part.column(1).to_pylist())):
                        text, *rest = zip(*rows)
                        yield pa.record_batch([part.column(0).take(pa.array(text)), *map(pa.array, rest, kinds)], schema.names)

        found = found.union(docs.select(id_col, text_col).mapInArrow(search, schema))
    return found


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    edits: float = 0.2,
    recall: float = 0.95,
    min_words: int = 8,
    block_items: int = 5_000,
) -> DataFrame:
    """The rows of ``docs`` whose text has none of the items, found as in
    ``find_benchmark_passages``. Each row is judged by itself, so ids do not matter."""
    kept = docs
    for index in _blocks(benchmark, item_col, item_text_col, block_items, min_words, edits=edits, recall=recall):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches, shared=shared):
            for batch in batches:
                at = batch.schema.get_field_index(text_col)
                for k in range(0, batch.num_rows, 500):
                    part = batch.slice(k, 500)
                    found = {hit[0] for hit in shared.value.search(part.column(at).to_pylist())}
                    yield part.filter(pa.array([row not in found for row in range(part.num_rows)], pa.bool_()))

        kept = kept.mapInArrow(clean, docs.schema)
    return kept
