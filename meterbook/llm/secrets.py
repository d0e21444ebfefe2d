"""Finding credentials in text: fixed patterns, and formats learned from what they find.

Three patterns find assignments of secrets, access keys and long hexadecimal strings. Their
finds serve as labelled credentials: for each kind a prefix tree of the credentials is
folded into a probabilistic automaton by merging states whose futures are statistically
compatible (ALERGIA). Every other long token is then scored by all automata, and reported
as kind ``format`` when one of them finds it as likely as its own credentials.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}")
KINDS = ("assign", "access", "hex", "format")

Span = tuple[int, str, int]  # start, kind, end


def pattern_spans(text: str) -> list[tuple[int, str, int, str]]:
    """``(start, kind, end, credential)`` of the fixed patterns, in code points. A match
    whose credential is too short is dropped, but the text it covers is used up."""
    found = [(m.start(), "assign", m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), "access", m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), "hex", m.end(), m[0]) for m in HEX.finditer(text)]


def symbols(token: str) -> str:
    """Formats differ by classes of characters, not by case: digits, letters a-f, other
    letters, and each mark by itself."""
    return re.sub("[g-z]", "z", re.sub("[a-f]", "a", re.sub("[0-9]", "0", token.lower())))


class FormatAutomaton:
    """A probabilistic automaton of the tokens of one kind."""

    def __init__(self, tokens: Iterable[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[Counter] = [Counter()]  # by symbol; "" is the end of a token
        tokens = [symbols(t) for t in tokens]
        for token in tokens:
            state = 0
            for symbol in [*token, ""]:
                self.seen[state][symbol] += 1
                if symbol:
                    if symbol not in self.next[state]:
                        self.next[state][symbol] = len(self.next)
                        self.next.append({})
                        self.seen.append(Counter())
                    state = self.next[state][symbol]
        self._merge(math.sqrt(math.log(2 / alpha) / 2))
        scores = sorted(map(self.score, tokens))
        self.floor = scores[len(scores) // 50] if scores else math.inf

    def _merge(self, width: float) -> None:
        """Red states are settled; each state next to them joins a compatible one or is
        settled itself."""
        red = [0]
        while blue := next(((s, a, t) for s in red for a, t in self.next[s].items() if t not in red), None):
            source, symbol, state = blue
            for other in red:
                if self._compatible(other, state, width):
                    self.next[source][symbol] = other
                    self._fold(other, state)
                    break
            else:
                red.append(state)

    def _compatible(self, a: int, b: int, width: float) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            m, n = self.seen[a].total(), self.seen[b].total()
            bound = width * (1 / math.sqrt(m) + 1 / math.sqrt(n))  # Hoeffding
            if any(abs(self.seen[a][s] / m - self.seen[b][s] / n) > bound for s in self.seen[a].keys() | self.seen[b].keys()):
                return False
            pairs += [(self.next[a][s], t) for s, t in self.next[b].items() if s in self.next[a]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            self.seen[into] += self.seen[tree]
            for symbol, state in self.next[tree].items():
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], state))
                else:
                    self.next[into][symbol] = state

    def score(self, token: str) -> float:
        """Mean log-likelihood per symbol of a token given as ``symbols``, its end included."""
        state, total = 0, 0.0
        for symbol in [*token, ""]:
            seen = self.seen[state]
            total += math.log((seen[symbol] + 0.01) / (seen.total() + 0.1))
            if symbol:
                if symbol not in self.next[state]:
                    return -math.inf
                state = self.next[state][symbol]
        return total / (len(token) + 1)


def learn_formats(docs: DataFrame, text_col: str = "text", sample: int = 500) -> dict[str, FormatAutomaton]:
    """An automaton for each kind of credential that the patterns find in ``docs``.

    It is fitted on at most ``sample`` different credentials of a kind, the first by hash;
    a kind with fewer than 20 teaches nothing.
    """

    def credentials(batches):
        held: dict[str, set] = defaultdict(set)
        for batch in batches:
            for text in batch.column(0):
                for _, kind, _, token in pattern_spans(text.as_py() or ""):
                    if re.search("[0-9]", token) and len(token) >= 16:
                        held[kind].add(token)
        rows = [(kind, token) for kind, tokens in held.items() for token in tokens]
        yield pa.record_batch([pa.array(c, pa.string()) for c in (zip(*rows) if rows else ([], []))], ["kind", "token"])

    found = docs.select(text_col).mapInArrow(credentials, "kind string, token string").distinct()
    order = F.xxhash64("token")
    tokens = found.groupBy("kind", F.pmod(order, F.lit(64)).alias("part")).agg(F.sort_array(F.collect_list(F.struct(order.alias("h"), "token"))).alias("t"))
    taken = tokens.select("kind", F.explode(F.slice("t", 1, -(-sample // 64))).alias("t")).select("kind", "t.token").collect()
    by_kind = defaultdict(list)
    for kind, token in sorted(map(tuple, taken)):
        by_kind[kind].append(token)
    return {kind: FormatAutomaton(tokens[:sample]) for kind, tokens in by_kind.items() if len(tokens) >= 20}


def find_spans(text: str | None, formats: dict[str, FormatAutomaton]) -> list[Span]:
    """Spans of all kinds by start, then in the order of ``KINDS``. Learned spans are
    tokens outside the others."""
    text = text or ""
    spans = sorted(s[:3] for s in pattern_spans(text))
    # Of the spans that start before a candidate's end, the one that goes furthest tells whether any meets it.
    starts, furthest = [s[0] for s in spans], list(accumulate((s[2] for s in spans), max))
    for m in CANDIDATE.finditer(text) if formats else ():
        before = bisect_left(starts, m.end())
        if not before or furthest[before - 1] <= m.start():
            token = symbols(m[0])
            if any(f.score(token) >= f.floor for f in formats.values()):
                spans.append((m.start(), "format", m.end()))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 500) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end in code points, kind) of every row. NULL and
    empty texts have none."""
    formats = learn_formats(docs, text_col, sample)
    kind = docs.schema[id_col].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches):
        for batch in batches:
            spans = [[{"start": s, "end": e, "kind": k} for s, k, e in find_spans(t.as_py(), formats)] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(id_col, text_col).mapInArrow(scan, f"doc_id {kind}, spans array<struct<start: long, end: long, kind: string>>")


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]", sample: int = 500) -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; other texts stay as they are."""
    formats = learn_formats(docs, text_col, sample)

    def masked(text: str | None) -> str | None:
        parts, end = [], 0
        for start, _, stop in find_spans(text, formats):
            if start >= end:
                parts += [text[end:start], mask]
            end = max(end, stop)
        return "".join([*parts, text[end:]]) if end else text

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = pa.array([masked(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield pa.record_batch([texts if k == at else c for k, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)

