"""Cross-site boilerplate: drop lines that many different sites repeat.

A line that occurs on many sites (navigation, licence notes, banners) carries no content of
its own. The number of distinct sites of every line is first estimated with one mergeable
HyperLogLog sketch per line hash, built map-side and merged by the aggregation. Lines whose
estimate lies near the threshold are then counted exactly, so the decision never depends on
the sketch's error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.llm.tables import read_table, stored


def line_key(line: Column) -> Column:
    """Hash of a line without surrounding blanks; two 64-bit lanes."""
    bare = F.trim(F.translate(line, "\t\r", "  "))
    return F.struct(F.xxhash64(bare).alias("a"), F.xxhash64(F.lit(1), bare).alias("b"))


def document_lines(docs: DataFrame, key: str, text: str, site: str, min_chars: int = 1) -> DataFrame:
    """Distinct lines of ``min_chars`` characters or more of each document: ``doc, site, line`` (the line's hash).

    A null site counts as one site of its own.
    """
    lines = F.filter(F.split(F.col(text), "\n", -1), lambda s: F.length(F.trim(F.translate(s, "\t\r", "  "))) >= min_chars)
    return docs.select(
        F.col(key).alias("doc"), F.coalesce(F.xxhash64(F.col(site)), F.lit(0)).alias("site"),
        F.explode(F.array_distinct(F.transform(lines, line_key))).alias("line"))


def widespread_lines(lines: DataFrame, min_sites: int, lg_k: int = 8, margin: float = 0.3) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites: ``line, keeper`` (smallest document with it).

    ``lg_k`` sets the sketch size (2**lg_k registers, relative error about 1.04 / sqrt(2**lg_k));
    estimates within ``margin`` of the threshold, over four times that error, are recounted.
    """
    spread = stored(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", lg_k)).alias("sites"), F.min("doc").alias("keeper"))
        .where(F.col("sites") >= min_sites * (1 - margin)))
    near = spread.where(F.col("sites") <= min_sites * (1 + margin))
    recounted = (lines.select("line", "site").distinct().join(near, "line")
                 .groupBy("line").agg(F.count("*").alias("exact"), F.first("keeper").alias("keeper"))
                 .where(F.col("exact") >= min_sites))
    clear = spread.where(F.col("sites") > min_sites * (1 + margin))
    return clear.select("line", "keeper").unionByName(recounted.select("line", "keeper"))


def drop_widespread_lines(docs: DataFrame, min_sites: int = 10, key: str = "doc_id", text: str = "text",
                          site: str = "source", keep_emptied: bool = True, min_chars: int = 10) -> DataFrame:
    """``docs`` with every line that occurs on ``min_sites`` sites or more left only where it came first.

    The document with the smallest key keeps its copy, so no content is lost altogether.
    Lines compare without surrounding blanks. Those of under ``min_chars`` characters stay: ordinary
    short lines reach many sites by chance. All columns are returned, in order, with ``text``
    rewritten, whatever their names; null and empty texts, and rows with a null key, are
    returned unchanged. Rows that share a key lose the lines that any of them has to lose. A table
    without rows gives one without rows. Without ``keep_emptied``,
    documents that lose all their words go, such as further copies of a text found on many sites.
    """
    # Hashing lines is most of the work, so it is done once; the hashes are small.
    lines = stored(document_lines(docs.where(F.col(key).isNotNull()), key, text, site, min_chars))
    wide = stored(widespread_lines(lines, min_sites))
    hits = (lines.select("doc", "line").join(wide, "line").where(F.col("doc") > F.col("keeper"))
            .groupBy("doc").agg(F.collect_set("line").alias("drop")))
    rows = docs.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    kept = F.array_join(F.filter(F.split(F.col("row")[text], "\n", -1),
                                 lambda s: ~F.array_contains(F.col("drop"), line_key(s))), "\n")
    joined = rows.join(hits.hint("shuffle_hash"), rows["id"] == hits["doc"], "left")
    if not keep_emptied:
        joined = joined.where(F.col("drop").isNull() | kept.rlike(r"\S"))
    cleaned = F.when(F.col("drop").isNull(), F.col("row")[text]).otherwise(kept)
    return joined.select(*[cleaned.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def cleaned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table without its cross-site boilerplate lines."""
    return drop_widespread_lines(read_table(spark, source_dir, "documents"))
