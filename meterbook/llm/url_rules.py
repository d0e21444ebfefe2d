"""Allowing and blocking pages by their URLs: written rules, and rules mined from them.

A written rule names a host and a path prefix. URLs that no written rule decides are judged
by association: FP-growth mines which combinations of URL tokens (host labels, path
segments, query keys) go along with a label, and the combinations that are frequent and
reliable enough become rules. An inverted index from token to rules finds those that a URL
satisfies: the ones of which it holds all tokens.

Labels often come from a few sources, such as written rules, and a combination may merely
repeat one of them. Where the source of each label is known, every source is hidden in turn:
a combination counts only if the others teach it and it then gets the hidden pages right.
Otherwise pages without a label count against a combination: one that is mostly found on
them says little about them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.sources.sinks import new_work_dir

WrittenRule = tuple[str, str, str]  # host, path prefix, verdict
LABEL = "label="
SALTS = 32


def url_host(url: Column) -> Column:
    """The host in lower case; empty for NULL and for text without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def written_rule(host: Column, path: Column, rules: Sequence[WrittenRule], value) -> Column:
    """``value`` of the longest rule that fits, or NULL. A rule fits its host and all
    subdomains, for paths that start with the rule's."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + rule[0])) & F.startswith(path, F.lit(rule[1]))
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def url_tokens(url: Column) -> Column:
    """The different tokens of a URL; numbers count as one token."""
    part = lambda kind, text, cut: F.transform(F.filter(F.split(text, cut), lambda t: t != ""), lambda t: F.concat(F.lit(kind), t))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    segments = F.regexp_replace(url_path(url), "[0-9]+", "0")
    return F.array_distinct(F.concat(part("host ", url_host(url), r"\."), part("path ", segments, "/"), part("query ", F.regexp_replace(query, "=[^&]*", ""), "&")))


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _satisfied(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules of which each row's ``mined_tokens`` hold all tokens."""
    index = rules.select(F.explode("tokens").alias("token"), "rule_id", F.size("tokens").alias("needed"), "label", "confidence", "support")
    met = sets.select("mined_tokens", F.explode("mined_tokens").alias("token")).join(index, "token")
    return met.groupBy("mined_tokens", "rule_id", "needed", "label", "confidence", "support").count().where(F.col("count") == F.col("needed")).drop("count")


def _used_tokens(url: Column, rules: DataFrame) -> Column | None:
    """The tokens of a URL that rules use, sorted; None without rules."""
    used = sorted(r[0] for r in rules.select(F.explode("tokens")).distinct().collect())
    return F.sort_array(F.array_intersect(url_tokens(url), F.array(*map(F.lit, used)))) if used else None


def _confidence_on_all_pages(counts: DataFrame) -> DataFrame:
    """Of all pages with a rule's tokens, labelled or not, the share that has its label."""
    return counts.groupBy("rule_id").agg((F.sum("right") / F.sum("n")).alias("confidence"))


def _confidence_on_hidden_sources(counts: DataFrame, least: float, min_confidence: float) -> DataFrame:
    """Of the pages of sources that were hidden in turn, the share that a rule learned from
    the other sources gets right. Rules that rest on a single source are never tested and
    left out, as are those with fewer than ``least`` pages to learn from or to be tested on."""
    labelled = counts.where("given IS NOT NULL").groupBy("rule_id", "source").agg(F.sum("n").alias("n"), F.sum("right").alias("right"))
    whole = Window.partitionBy("rule_id")
    others = labelled.select("*", (F.sum("n").over(whole) - F.col("n")).alias("other_n"), (F.sum("right").over(whole) - F.col("right")).alias("other_right"))
    tested = others.where((F.col("other_n") >= F.greatest(F.lit(1.0), F.lit(least))) & (F.col("other_right") >= min_confidence * F.col("other_n")))
    return tested.groupBy("rule_id").agg((F.sum("right") / F.sum("n")).alias("confidence"), F.sum("n").alias("n")).where(F.col("n") >= least).drop("n")


def mine_rules(
    pages: DataFrame, url_col: str, label_col: str, source_col: str | None = None, min_support: float = 0.005, min_confidence: float = 0.95
) -> DataFrame:
    """``rule_id``, ``tokens``, ``label``, ``confidence`` and ``support`` of the token
    combinations that lead to a label. Support is a share of the labelled pages. Confidence
    is measured on sources hidden in turn if ``source_col`` tells where labels come from,
    else on all pages with the tokens, labelled or not. No labelled rows give no rules."""
    spark = pages.sparkSession
    rows = pages.where(F.col(label_col).isNotNull()).select(F.concat(url_tokens(F.col(url_col)), F.array(F.concat(F.lit(LABEL), label_col))).alias("items"))
    labelled = rows.count()
    if not labelled:
        return spark.createDataFrame([], "rule_id long, tokens array<string>, label string, confidence double, support double")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(rows)
    label = F.element_at("consequent", 1)
    found = model.associationRules.where(F.startswith(label, F.lit(LABEL))).select(
        F.xxhash64(F.sort_array("antecedent"), label).alias("rule_id"),
        F.col("antecedent").alias("tokens"),
        F.substring(label, len(LABEL) + 1, 1 << 20).alias("label"),
        "confidence",
        "support",
    )
    path = new_work_dir(spark, "url_rules")
    found.write.parquet(path)
    rules = spark.read.parquet(path)
    # Both ways to measure confidence only lower it, so no rule is missing here.
    tokens = _used_tokens(F.col(url_col), rules)
    if tokens is None:
        return rules
    source = F.lit(None).cast("string") if source_col is None else F.col(source_col)
    sets = pages.groupBy(tokens.alias("mined_tokens"), F.col(label_col).alias("given"), source.alias("source")).agg(F.count("*").alias("n"))
    met = _satisfied(sets.select("mined_tokens").distinct(), rules).select("mined_tokens", "rule_id", "label").join(sets, "mined_tokens")
    counts = met.withColumn("right", F.when(F.col("given") == F.col("label"), F.col("n")).otherwise(0))
    measured = _confidence_on_all_pages(counts) if source_col is None else _confidence_on_hidden_sources(counts, min_support * labelled, min_confidence)
    return rules.drop("confidence").join(measured.where(F.col("confidence") >= min_confidence), "rule_id").select("rule_id", "tokens", "label", "confidence", "support")


def label_by_rules(urls: DataFrame, url_col: str, rules: DataFrame, default: str) -> DataFrame:
    """``urls`` with the column ``mined_label`` last, in place of any of that name: the label
    of the most reliable rule a URL satisfies, then the most frequent one, or ``default``
    where none fits.

    Only tokens that rules use matter, and a token must be frequent for that, so they are
    few; the index is asked once for each different set of them. Many URLs may share a set,
    so its answer is copied and each copy serves a part of them.
    """
    kept = [c for c in urls.columns if c.lower() != "mined_label"]
    tokens = _used_tokens(F.col(url_col), rules)
    if tokens is None:
        return urls.select(*map(_quoted, kept), F.lit(default).alias("mined_label"))
    plain = [_quoted(c) for c, kind in urls.dtypes if "<" not in kind and kind != "variant"]
    marked = urls.select(F.struct(*map(_quoted, kept)).alias("row"), tokens.alias("mined_tokens"), F.pmod(F.xxhash64(*plain), F.lit(SALTS)).alias("salt"))
    best = _satisfied(marked.select("mined_tokens").distinct(), rules).groupBy("mined_tokens").agg(F.max(F.struct("confidence", "support", "label")).alias("best"))
    copies = best.select("mined_tokens", F.col("best.label").alias("found"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    return marked.join(copies, ["mined_tokens", "salt"], "left").select("row.*", F.coalesce("found", F.lit(default)).alias("mined_label"))
