"""Quality rules whose thresholds keep the loss of good text within a stated risk.

A rule rejects a text when a signal, such as its share of symbols, exceeds a cutoff. The
cutoffs of all signals form one fixed sequence of joint rules, from lax to strict, which is
tested on the labelled good texts of each stratum: if more than the risk of them were lost
in truth, how likely would so few be lost among these? The exact binomial tail answers
that. Testing stops at the first rule that fails, and the one before it is used. A sequence
fixed beforehand needs no share of the error per test, only one per stratum. So with
probability ``1 - error`` no stratum loses more good texts than the risk.

All of it is Spark SQL expressions; a text is never taken apart into rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"


def _let(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """How many of ``words`` lie in a run of ``window`` words that the array has twice or
    more. Runs are sorted as numbers: the high bits are the run's hash, the low ones its
    place; the whole hashes of neighbours are compared as well."""

    def covered(words: Column) -> Column:
        bits = F.length(F.bin(F.size(words)))
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - window), lambda k: F.xxhash64(*(F.get(words, k + j) for j in range(window))))
        return _let(runs, lambda hashes: _let(bits, lambda b: spread(hashes, b)))

    def spread(hashes: Column, bits: Column) -> Column:
        shifted = lambda x: F.call_function("shiftleft", x, bits)
        place = lambda entry: entry.bitwiseAND(shifted(F.lit(1).cast("long")) - 1).cast("int")
        entries = F.sort_array(F.transform(hashes, lambda h, k: shifted(h).bitwiseOR(k.cast("long"))))
        run = lambda e, k: F.get(hashes, place(F.get(e, k)))
        again = lambda e: F.filter(e, lambda _, k: (run(e, k) == run(e, k - 1)) | (run(e, k) == run(e, k + 1)))
        new_words = lambda at: F.transform(at, lambda p, k: F.least(F.lit(window), F.coalesce(p - F.get(at, k - 1), F.lit(window))))
        return F.aggregate(_let(F.sort_array(F.transform(_let(entries, again), place)), new_words), F.lit(0), lambda a, x: a + x)

    return F.when(F.size(words) > window, covered(words)).otherwise(0).cast("long")


def text_signals(text: Column) -> dict[str, Column]:
    """Counts over a whole text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_lines`` (lines with
    a word) and ``n_repeat_words``. A NULL text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    words = F.filter(F.split(text, "[ \\x09-\\x0D]+"), lambda w: w != "")
    return {
        "n_words": _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_window_words(w).alias("repeated"))),
        "word_chars": F.length(F.translate(text, WHITE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_lines": _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))),
    }


def with_signals(docs: DataFrame, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the counts of ``text_signals``."""
    signals = text_signals(F.col(text_col))
    counted = docs.select(*keep, *(c.alias(f"_{n}") for n, c in signals.items()))
    return counted.select(
        *keep,
        F.col("_n_words.n").alias("n_words"),
        F.col("_word_chars").alias("word_chars"),
        F.col("_n_symbols").alias("n_symbols"),
        F.col("_n_lines.n").alias("n_lines"),
        F.col("_n_lines.repeated").alias("n_dup_lines"),
        F.col("_n_words.repeated").alias("n_repeat_words"),
    )


def log_gamma(x: Column) -> Column:
    """Natural logarithm of gamma for x >= 1, by Stirling's series at x + 8."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    below = x
    for k in range(1, 8):
        below = below * (x + k)
    return series - F.log(below)


def binomial_tail(lost: Column, total: Column, risk: float) -> Column:
    """The exact probability of at most ``lost`` losses among ``total`` when each is lost
    with probability ``risk``. Terms are summed from the largest down, and stop where they
    no longer change the sum; a tail that holds the mean counts as 1."""
    lost, total = lost.cast("double"), total.cast("double")
    largest = F.exp(log_gamma(total + 1) - log_gamma(lost + 1) - log_gamma(total - lost + 1) + lost * F.log(F.lit(risk)) + (total - lost) * F.log(F.lit(1 - risk)))
    terms = F.least(lost, 40 + 12 * F.sqrt(total)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] * (lost - k + 1) / (total - lost + k) * ((1 - risk) / risk)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    steps = F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>"))
    return F.when(lost >= total * risk, 1.0).otherwise(largest * F.aggregate(steps, start, add, lambda s: s["sum"]))


def controlled_cutoffs(good: DataFrame, stratum: str, signals: Mapping[str, Sequence[float]], risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """``stratum``, ``signal`` and ``cutoff``: those of the strictest joint rule that is
    proven to lose at most ``risk`` of the stratum's good texts.

    ``good`` has a row per labelled good text; NULL is a stratum like any other. Where no
    rule is proven, as with few labels, there is no row and the rules stay off.
    """
    steps = joint_rules(signals)
    exceeds = lambda rule: F.greatest(F.lit(False), *(F.coalesce(F.col(s) > c, F.lit(False)) for s, c in rule.items()))
    counts = good.groupBy(stratum).agg(F.count("*").alias("total"), *(F.count_if(exceeds(rule)).alias(f"lost_{k}") for k, rule in enumerate(steps)))
    allowed = error / max(1, good.select(stratum).distinct().count())
    # A stricter rule loses no fewer texts, so all rules before the last that passes pass too.
    tests = F.array(*(F.struct(F.lit(k).alias("step"), F.col(f"lost_{k}").alias("lost")) for k in range(len(steps))))
    tested = counts.select(stratum, "total", F.explode(tests).alias("test")).where(binomial_tail(F.col("test.lost"), F.col("total"), risk) <= allowed)
    rules = F.array(*(F.array(*(F.struct(F.lit(s).alias("signal"), F.lit(c).alias("cutoff")) for s, c in rule.items())) for rule in steps))
    return tested.groupBy(stratum).agg(F.max("test.step").alias("step")).select(stratum, F.inline(F.get(rules, F.col("step"))))


def joint_rules(signals: Mapping[str, Sequence[float]]) -> list[dict[str, float]]:
    """Cutoffs by signal, from lax to strict. Each rule tightens one signal of the one
    before, and all signals get through their cutoffs at the same pace."""
    moves = sorted(((k + 1) / len(c), s, x) for s, c in signals.items() for k, x in enumerate(sorted(map(float, c), reverse=True)))
    steps, rule = [], {}
    for _, signal, cutoff in moves:
        rule = rule | {signal: cutoff}
        steps.append(rule)
    return steps


def passes_rules(cutoffs: DataFrame, stratum: str) -> Column:
    """Whether a row with the signals as columns exceeds none of the cutoffs of its stratum.
    The cutoffs are a row per stratum and signal, and become part of the expression."""
    passed = F.lit(True)
    for name, signal, cutoff in cutoffs.select(stratum, "signal", "cutoff").collect():
        passed = passed & ~(F.col(stratum).eqNullSafe(F.lit(name)) & F.coalesce(F.col(signal) > cutoff, F.lit(False)))
    return passed
