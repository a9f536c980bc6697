"""Review reports over the silver customer reviews and curated review chunks."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbline.functions.columns import has_text, money_sum, row_digest, words

# Python workers receive this module's functions by value, so they need no installed copy
# of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def franchise_review_lists(franchises: DataFrame, reviews: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per franchise id: its review texts once per review row, and review and chunk row counts."""
    ids = franchises.select("franchiseID").distinct()
    rv = (reviews.where(F.col("franchiseID").isNotNull()).groupBy("franchiseID")
          .agg(F.array_sort(F.collect_list("review")).alias("reviews"),
               F.count(F.lit(1)).alias("review_rows")))
    ch = (chunks.where(F.col("franchiseID").isNotNull()).groupBy("franchiseID")
          .agg(F.count(F.lit(1)).alias("chunk_rows")))
    return (ids.join(rv, "franchiseID", "left").join(ch, "franchiseID", "left")
            .select("franchiseID",
                    F.coalesce("reviews", F.array().cast("array<string>")).alias("reviews"),
                    F.coalesce("review_rows", F.lit(0)).cast("long").alias("review_rows"),
                    F.coalesce("chunk_rows", F.lit(0)).cast("long").alias("chunk_rows")))


def franchise_review_summary(franchises: DataFrame, reviews: DataFrame, chunks: DataFrame) -> DataFrame:
    ids = franchises.select("franchiseID").distinct()
    rv = (reviews.where(F.col("franchiseID").isNotNull()).groupBy("franchiseID")
          .agg(F.count(F.lit(1)).alias("review_rows"),
               F.count_if(has_text("review")).alias("reviews_with_text"),
               F.min("customer_review_date").alias("first_review"),
               F.max("customer_review_date").alias("last_review")))
    ch = (chunks.where(F.col("franchiseID").isNotNull()).groupBy("franchiseID")
          .agg(F.count(F.lit(1)).alias("chunk_rows"),
               F.count_distinct("review_uri").alias("documents")))
    zero = F.lit(0).cast("long")
    return (ids.join(rv, "franchiseID", "left").join(ch, "franchiseID", "left")
            .select("franchiseID", F.coalesce("review_rows", zero).alias("review_rows"),
                    F.coalesce("reviews_with_text", zero).alias("reviews_with_text"),
                    "first_review", "last_review",
                    F.coalesce("chunk_rows", zero).alias("chunk_rows"),
                    F.coalesce("documents", zero).alias("documents")))


def review_monthly_volume(reviews: DataFrame) -> DataFrame:
    rows = reviews.where(F.col("franchiseID").isNotNull() & F.col("customer_review_date").isNotNull())
    return (rows.groupBy("franchiseID", F.year("customer_review_date").alias("year"),
                         F.month("customer_review_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews")))


def review_word_frequency(reviews: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most frequent words per franchise, ties kept (rank by strictly more)."""
    tokens = (reviews.where(F.col("franchiseID").isNotNull() & F.col("review").isNotNull())
              .select("franchiseID", F.explode(words("review")).alias("word")))
    counts = tokens.groupBy("franchiseID", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("franchiseID").orderBy(F.desc("occurrences"))
    return (counts.withColumn("word_rank", F.rank().over(w)).where(F.col("word_rank") <= top)
            .select("franchiseID", "word", "occurrences", F.col("word_rank").cast("int")))


# Words that mark a review as praise or as a complaint, compared whole and in lower case.
PRAISE_WORDS = ("good", "great", "excellent", "delicious", "tasty", "lovely", "friendly", "fresh", "warm",
                "clean", "pleasant")
COMPLAINT_WORDS = ("bad", "awful", "stale", "dry", "hard", "burnt", "slow", "dirty", "rude", "waited", "steep")


def occurrences(tokens: str, listed: Sequence[str]) -> Column:
    """How many words of an array column are among the listed ones."""
    return F.size(F.filter(tokens, lambda w: w.isin(*listed)))


def review_sentiment_by_month(reviews: DataFrame) -> DataFrame:
    """Praise and complaints per franchise and month: which kind of word a review has more of."""
    rows = (reviews.where(F.col("franchiseID").isNotNull() & F.col("customer_review_date").isNotNull())
            .select("franchiseID", "customer_review_date", words(F.coalesce("review", F.lit(""))).alias("_words"))
            .withColumn("_balance", occurrences("_words", PRAISE_WORDS) - occurrences("_words", COMPLAINT_WORDS)))
    return (rows.groupBy("franchiseID", F.year("customer_review_date").alias("year"),
                         F.month("customer_review_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("_balance") > 0).alias("praise"),
                 F.count_if(F.col("_balance") < 0).alias("complaints"))
            .withColumn("praise_share", F.col("praise") / F.col("reviews"))
            .withColumn("complaint_share", F.col("complaints") / F.col("reviews")))


def review_search(chunks: DataFrame, questions: Sequence[str], top: int = 10) -> DataFrame:
    """The ``top`` passages per question by BM25 relevance (k1 1.2, b 0.75), ties included.

    Two scans and no shuffle of texts: one counts passages, their mean length and those with each
    word asked for; the other scores each passage where it lies and passes on only each task's best.
    """
    spark = chunks.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "question string")
    terms_of = {r.question: r.terms for r in asked.select(
        "question", F.array_sort(F.array_distinct(words("question"))).alias("terms")).collect()}
    terms = sorted({t for found in terms_of.values() for t in found})
    passages = chunks.distinct()
    counted = (passages.withColumn("_words", words(F.coalesce("chunked_text", F.lit(""))))
               .select(*passages.columns, F.size("_words").alias("_length"),
                       *[occurrences("_words", [t]).alias(f"_f{i}") for i, t in enumerate(terms)]))
    corpus = counted.agg(F.count(F.lit(1)).alias("n"), F.avg("_length").alias("mean"),
                         *[F.count_if(F.col(f"_f{i}") > 0).alias(f"n{i}") for i in range(len(terms))]).first()

    def relevance(i: int) -> Column:
        rarity = math.log(1 + (corpus.n - corpus[f"n{i}"] + 0.5) / (corpus[f"n{i}"] + 0.5))
        f = F.col(f"_f{i}")
        length = F.col("_length") / F.lit(corpus.mean or 1.0)
        return F.lit(rarity * 2.2) * f / (f + 1.2 * (0.25 + 0.75 * length))

    scores = [F.struct(F.lit(q).alias("question"),
                       F.round(sum((relevance(terms.index(t)) for t in found), F.lit(0.0)), 6).alias("score"))
              for q, found in terms_of.items()]
    best = Window.partitionBy("question").orderBy(F.desc("score"))
    return (counted.select(F.explode(F.array(*scores)).alias("_s"), *passages.columns)
            .select("_s.*", *passages.columns).where(F.col("score") > 0)
            .withColumn("position", F.rank().over(best)).where(F.col("position") <= top)
            .select("question", "position", "score", "chunk_id", "franchiseID", "gold_review_date",
                    "chunked_text", "review_uri"))


def review_document_stats(chunks: DataFrame) -> DataFrame:
    rows = chunks.distinct()
    return (rows.groupBy("review_uri")
            .agg(F.min("franchiseID").alias("franchiseID"),
                 F.count_distinct("chunk_id").alias("chunks"),
                 F.coalesce(F.sum(F.length("chunked_text")), F.lit(0)).cast("long").alias("characters"),
                 F.min("gold_review_date").alias("gold_review_date")))


def franchise_reviews_vs_revenue(franchises: DataFrame, sales: DataFrame, reviews: DataFrame) -> DataFrame:
    ids = franchises.select("franchiseID").distinct()
    per_sales = (sales.where(F.col("franchiseID").isNotNull()).groupBy("franchiseID")
                 .agg(F.count(F.lit(1)).alias("orders"), money_sum("totalprice").alias("revenue")))
    per_reviews = (reviews.where(F.col("franchiseID").isNotNull()).groupBy("franchiseID")
                   .agg(F.count(F.lit(1)).alias("review_rows")))
    out = ids.join(per_sales, "franchiseID", "left").join(per_reviews, "franchiseID", "left")
    rows = F.coalesce("review_rows", F.lit(0)).cast("long")
    orders = F.coalesce("orders", F.lit(0)).cast("long")
    return out.select("franchiseID", orders.alias("orders"),
                      F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                      rows.alias("review_rows"),
                      F.when(rows == 0, F.lit(None).cast("double"))
                      .otherwise(orders / rows).alias("orders_per_review"))


# ---------------------------------------------------------------- near duplicates
def shingles(tokens: str = "_words", size: int = 3):
    """Distinct runs of ``size`` consecutive words of an array column (empty if too short)."""
    w = F.col(tokens)
    return F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
        lambda i: F.array_join(F.slice(w, i + 1, size), " ")))


_MINHASH_FUNCTIONS = 100


def _multipliers(k: int, seed: int = 42):
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63, size=k, dtype=np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63, size=k, dtype=np.uint64)
    return a, b


_A, _B = _multipliers(_MINHASH_FUNCTIONS)


@F.pandas_udf(T.ArrayType(T.LongType()))
def minhash_signature(shingle_hashes: pd.Series) -> pd.Series:
    """MinHash signature of each set of 64-bit shingle hashes: for each of the fixed
    multiply-shift functions (a*x + b, top 32 bits), the minimum over the set."""
    out = []
    for hashes in shingle_hashes:
        x = np.asarray(hashes, dtype=np.int64).view(np.uint64)
        values = (np.outer(_A, x) + _B[:, None]) >> np.uint64(32)
        out.append(values.min(axis=1).astype(np.int64))
    return pd.Series(out)


def review_near_duplicates(reviews: DataFrame, bands: int = 20, rows_per_band: int = 5,
                           min_jaccard: float = 0.8) -> DataFrame:
    """Pairs of distinct reviews whose 3-word shingle sets have Jaccard >= ``min_jaccard``.

    MinHash with ``bands`` x ``rows_per_band`` hash functions proposes candidates (two
    reviews sharing any band); each candidate's exact Jaccard decides. With 20 x 5 a pair
    at 0.9 is proposed with probability above 1 - 1e-7. Spark hashes each shingle once; the
    signature's hash functions run vectorised in numpy, one document at a time.
    """
    k = bands * rows_per_band
    if k > _MINHASH_FUNCTIONS:
        raise ValueError(f"at most {_MINHASH_FUNCTIONS} hash functions")
    one = (reviews.where(F.col("new_id").isNotNull())
           .groupBy("new_id").agg(F.min_by("review", row_digest(["review"])).alias("review")))
    docs = (one.withColumn("_words", words("review"))
            .where(F.size("_words") >= 3)
            .withColumn("_sh", F.array_sort(shingles("_words"))))
    signed = docs.select("new_id", "_sh",
                         minhash_signature(F.transform("_sh", lambda s: F.xxhash64(s))).alias("_mh"))
    keys = signed.select("new_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("_mh", b * rows_per_band + 1, rows_per_band)))).alias("_band", "_key"))
    a = keys.select(F.col("new_id").alias("new_id_a"), "_band", "_key")
    b = keys.select(F.col("new_id").alias("new_id_b"), "_band", "_key")
    candidates = (a.join(b, ["_band", "_key"]).where(F.col("new_id_a") < F.col("new_id_b"))
                  .select("new_id_a", "new_id_b").distinct())
    sa = signed.select(F.col("new_id").alias("new_id_a"), F.col("_sh").alias("_a"))
    sb = signed.select(F.col("new_id").alias("new_id_b"), F.col("_sh").alias("_b"))
    inter = F.size(F.array_intersect("_a", "_b"))
    union = F.size(F.array_union("_a", "_b"))
    return (candidates.join(sa, "new_id_a").join(sb, "new_id_b")
            .select("new_id_a", "new_id_b", (inter / union).alias("jaccard"))
            .where(F.col("jaccard") >= min_jaccard))
