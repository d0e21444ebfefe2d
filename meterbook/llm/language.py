"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled text. A new
text is parsed from left to right into the longest phrases that the automaton knows: text
in the same language needs few long phrases, other text many short ones. The language that
needs the fewest phrases, normalised by the amount of text it was learned from, wins.

The automata step through many texts at once. Texts are cut into blocks for that; a phrase
ends where its block ends, which costs each language at most one phrase per block.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024
CODES = 96  # for letters
SPACE, OTHER = 1, 2  # codes; 0 pads a block


class Alphabet:
    """Codes of lower-case letters. A run of anything else is one space. The most frequent
    letters of the learned texts have a code each; where a script has more, the others share
    the remaining codes, so that an automaton's table stays small. Letters that the learned
    texts lack share one code."""

    def __init__(self, texts: list[str]):
        counts = Counter(c for t in texts for c in t.lower() if c.isalpha())
        letters = sorted(counts, key=lambda c: (-counts[c], c))
        own, shared = (letters, []) if len(letters) <= CODES else (letters[: CODES // 2], letters[CODES // 2 :])
        self.size = 3 + min(len(letters), CODES)
        self.codes = np.full(0x110000, SPACE, np.uint8)
        self.codes[[k for k in range(0x110000) if chr(k).isalpha()]] = OTHER
        self.codes[[ord(c) for c in own]] = np.arange(3, 3 + len(own))
        self.codes[[ord(c) for c in shared]] = [3 + len(own) + ord(c) % (CODES - len(own)) for c in shared]

    def encode(self, text: str) -> np.ndarray:
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        return codes[(codes != SPACE) | np.concatenate([[True], codes[:-1] != SPACE])[: len(codes)]]


def suffix_automaton(codes: np.ndarray, symbols: int) -> np.ndarray:
    """The transition table of the automaton of all substrings of ``codes``: a row per
    state, a column per symbol, -1 where no substring goes on. State 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes.tolist():
        new, p = len(moves), last
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 != length[q]:
                clone = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = clone
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                q = clone
            link[new] = q
        last = new
    table = np.full((len(moves), symbols), -1, np.int32)
    for state, row in enumerate(moves):
        table[state, list(row)] = list(row.values())
    return table


def count_phrases(table: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Phrases of each row of ``blocks``, whose codes are followed by zeros only. Rows are
    expected longest first, so that the finished ones are passed over."""
    symbols, flat = table.shape[1], table.ravel()
    state, phrases = np.zeros(len(blocks), np.int64), np.zeros(len(blocks), np.int64)
    active = (blocks > 0).sum(axis=0)
    start = np.maximum(table[0], 0)  # an unknown symbol is a phrase of its own
    for column, n in zip(np.ascontiguousarray(blocks.T), active):
        if not n:
            break
        symbol = column[:n]
        after = flat[state[:n] * symbols + symbol]
        ended = np.flatnonzero((after < 0) | (state[:n] == 0))
        phrases[ended] += 1
        after[ended] = start[symbol[ended]]
        state[:n] = after
    return phrases


class LanguageModel:
    """Automata of ``texts`` by language, with up to ``learned_chars`` of each."""

    def __init__(self, texts: dict[str, list[str]], learned_chars: int = 40_000):
        self.languages = sorted(texts)
        self.alphabet = Alphabet([t for group in texts.values() for t in group])
        learned = [np.concatenate([[SPACE], *map(self.alphabet.encode, texts[k])])[:learned_chars] for k in self.languages]
        self.tables = [suffix_automaton(codes, self.alphabet.size) for codes in learned]
        self.cost = np.log2([len(codes) + 1 for codes in learned])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and a score from 0 to 1: the winner's share when each
        language counts by the inverse square of its phrases. A text without letters is
        ``und`` with score 0."""
        codes = [self.alphabet.encode(t or "") for t in texts]
        blocks = [(k, c[at : at + BLOCK]) for k, c in enumerate(codes) for at in range(0, len(c), BLOCK)]
        blocks.sort(key=lambda b: -len(b[1]))
        phrases = np.zeros((len(texts), len(self.tables)))
        if blocks:
            padded = np.zeros((len(blocks), len(blocks[0][1])), self.alphabet.codes.dtype)
            for row, (_, c) in zip(padded, blocks):
                row[: len(c)] = c
            owner = np.array([k for k, _ in blocks])
            for k, table in enumerate(self.tables):
                phrases[:, k] = np.bincount(owner, count_phrases(table, padded), len(texts)) * self.cost[k]
        known = np.array([bool((c > SPACE).any()) for c in codes], bool) & bool(self.tables)
        weight = 1 / np.maximum(phrases, 1) ** 2
        best = phrases.argmin(axis=1) if self.tables else np.zeros(len(texts), int)
        names = [self.languages[b] if k else "und" for b, k in zip(best, known)]
        return names, [float(w[b] / w.sum()) if k else 0.0 for w, b, k in zip(weight, best, known)]


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = 100, learned_chars: int = 40_000) -> LanguageModel:
    """A model fitted on about ``texts`` labelled texts per language, picked by hash, and
    at most ``learned_chars`` characters of them. Rows without text or language teach nothing."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = labelled.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("lang")).count()
    lot = F.pmod(F.xxhash64("text"), F.lit(1 << 32)) / float(1 << 32)
    each = learned_chars * 4 // texts
    # Each text gives a part from a place chosen by hash: beginnings often share a header.
    place = F.pmod(F.xxhash64("text", "lang"), F.greatest(F.length("text") - each, F.lit(0)) + 1).cast("int") + 1
    picked = rows.join(F.broadcast(counts), "lang").where(lot * F.col("count") < 2 * texts).select("lang", F.substring("text", place, F.lit(each)).alias("text"))
    by: dict[str, list[str]] = {}
    for lang, text in sorted(map(tuple, picked.distinct().collect())):
        by.setdefault(lang, []).append(text)
    # An equal part of each text, so that one long text does not make up the language.
    return LanguageModel({k: [t[: max(200, learned_chars // len(v) + 1)] for t in v] for k, v in by.items()}, learned_chars)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, by its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                names, scores = shared.value.predict(part.column(1).to_pylist())
                yield pa.record_batch([part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
