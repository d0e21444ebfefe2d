"""Text dumps from the HPC scheduler and the user roster, read into typed tables.

* Accounting dump: ``account|login|minutes`` (or comma-separated) with a header line,
  ``#`` comment lines, and rows without a login, which are skipped.
* Job-count dump: whitespace-separated columns and ``#`` comment lines; the project is the
  second field and the job count the fourth.
* Roster: CSV with a header (a leading byte-order mark is tolerated); records whose username
  begins with ``#`` are comments; text is trimmed, NULL becomes the empty string, and the last
  record of a username wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROSTER_COLUMNS = ("username", "email", "full_name", "department")


def read_usage_dump(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """(account, login, minutes) rows of an accounting dump."""
    lines = spark.read.text(path).select(F.trim("value").alias("line"))
    lines = lines.where((F.length("line") > 0) & ~F.col("line").startswith("#"))
    parts = F.split(F.col("line"), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep)
    rows = lines.select(
        F.trim(F.element_at(parts, 1)).alias("account"),
        F.trim(F.try_element_at(parts, F.lit(2))).alias("login"),
        F.trim(F.try_element_at(parts, F.lit(3))).try_cast("double").alias("minutes"),
    )
    return rows.where(
        (F.lower("account") != "account") & F.col("login").isNotNull() & (F.col("login") != "")
    )


def _job_count_lines(spark: SparkSession, path: str) -> DataFrame:
    line = F.regexp_replace("value", r"^\s+|\s+$", "")
    parts = F.split(line, r"\s+")
    count = F.try_element_at(parts, F.lit(4))
    return spark.read.text(path).where((line != "") & ~line.startswith("#")).select(
        "value", F.try_element_at(parts, F.lit(2)).alias("project"), F.when(count.rlike(r"^\d+$"), count.try_cast("long")).alias("jobs")
    )


def read_job_count_dump(spark: SparkSession, path: str) -> DataFrame:
    """(project, jobs) rows of a job-count dump; lines without a whole number as count are skipped."""
    return _job_count_lines(spark, path).where(F.col("jobs").isNotNull()).select("project", "jobs")


def malformed_job_counts(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a job-count dump that :func:`read_job_count_dump` skips, comments apart."""
    return _job_count_lines(spark, path).where(F.col("jobs").isNull()).select("value")


def account_job_counts(spark: SparkSession, path: str) -> DataFrame:
    """Jobs of each account over all lines of a job-count dump. Case matters."""
    return read_job_count_dump(spark, path).groupBy(F.col("project").alias("account")).agg(F.sum("jobs").alias("jobs"))


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """One row per username of a roster CSV (the last record of a username wins as a whole).

    Fields may hold commas, quotes and line breaks, so a file is read by one task, in order;
    a large roster is a folder of files, whose names give their order."""
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    raw = raw.toDF(*[c.lstrip("\ufeff").strip() for c in raw.columns])
    order = F.struct(F.input_file_name(), F.monotonically_increasing_id())
    trimmed = lambda c: F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"(?U)^\s+|\s+$", "")
    records = raw.select(*[trimmed(c).alias(c) for c in ROSTER_COLUMNS], order.alias("_at"))
    last = records.where((F.col("username") != "") & ~F.col("username").startswith("#")).groupBy("username").agg(
        F.max_by(F.struct(*ROSTER_COLUMNS[1:]), F.col("_at")).alias("r")
    )
    return last.select("username", *[F.col(f"r.{c}").alias(c) for c in ROSTER_COLUMNS[1:]])
