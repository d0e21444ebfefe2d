"""Each operator applied to whole tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import decontamination, language, minhash, ordinal_quality, packing, repeated_passages, risk_rules, secrets, simhash, url_rules, warc
from meterbook.sources.sinks import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read the archives back: what each page's record is."""
    path = warc.write_archives(warc.classify_captures(_table(spark, folder, "pages")), new_work_dir(spark, "archives"))
    records = warc.read_archives(spark, path)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into windows of 1,024 tokens: where each piece lies."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document that near copies lead to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's set of five-word shingles by size, and the smallest document that
    links of at least 85% shared shingles lead to; that one is kept."""
    found = minhash.near_duplicates(_table(spark, folder, "documents"), percent=85)
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, edited or not, and where."""
    return decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials of every document: counts by pattern, and all spans as text."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. A quarter of them, by hash of the id, is held out
    from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade (toxic 0, poor 1, good 2) and the chance that it is
    good; a document more likely good than not is kept. Without good ones among the labels
    that chance is NULL and all are kept."""
    docs = _table(spark, folder, "documents")
    model = ordinal_quality.fit_on_ratings(docs, graded(_table(spark, folder, "labels")))
    good = F.get("rating.reaches", F.lit(1))
    rated = ordinal_quality.score_quality(docs.select("doc_id", "text"), model)
    return rated.select("doc_id", F.col("rating.expected_grade").alias("expected_grade"), good.alias("p_good"), F.coalesce(good >= 0.5, F.lit(True)).alias("kept"))


def graded(labels: DataFrame) -> DataFrame:
    """Ratings from the labels: toxic text is worst, then text of poor quality."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


# Shares above which a text is rejected, from lax to strict. Each is tested before use.
SIGNAL_CUTOFFS = {
    "symbol_share": (0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02),
    "dup_line_share": (0.5, 0.4, 0.3, 0.2, 0.1),
    "repeat_share": (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1),
}


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality signals, and whether it passes the fixed limits and the
    rules of its language, whose cutoffs lose at most 2% of good documents."""
    path = new_work_dir(spark, "signals")
    risk_rules.with_signals(_table(spark, folder, "documents"), ["doc_id", "lang"]).write.parquet(path)
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    rows = spark.read.parquet(path).select(
        "*",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
    )
    good = _table(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id").distinct()
    cutoffs = risk_rules.controlled_cutoffs(rows.where("NOT base_failed").join(good, "doc_id"), "lang", SIGNAL_CUTOFFS)
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & risk_rules.passes_rules(cutoffs, "lang")).alias("kept"),
    )


URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict: the written rule's, or else that of rules mined from the pages
    which written rules decide. A mined rule must foretell written rules hidden from it."""
    url = F.col("url")
    pages = _table(spark, folder, "pages").select("page_id", "url", url_rules.url_host(url).alias("host"), url_rules.url_path(url).alias("path"))
    ruled = pages.select(
        "*",
        url_rules.written_rule(F.col("host"), F.col("path"), URL_RULES, lambda r: r[0] + r[1]).alias("rule"),
        url_rules.written_rule(F.col("host"), F.col("path"), URL_RULES, lambda r: r[2]).alias("ruled"),
    )
    judged = url_rules.label_by_rules(ruled, "url", url_rules.mine_rules(ruled, "url", "ruled", "rule"), "allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", "mined_label").alias("verdict"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    cut = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
