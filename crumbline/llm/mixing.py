"""Mixing sources to target weights by temperature, laid out in evenly mixed blocks.

Each source's natural share of the tokens is raised to an exponent between 0 (all sources
equal) and 1 (natural shares). The exponent is found by bisection so that the mix either
reaches a target entropy or repeats no source more often than allowed. The weights, times a
token budget, say how often each source is passed over. Every pass is a fresh permutation of
the source's documents, and the passes are dealt into blocks that each hold the target mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crumbline.llm.tables import broadcast_if_small, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def mix_entropy(z: float, s: float, exponent: float) -> float:
    """Entropy (nats) of weights p**a / z, given z = sum(p**a) and s = sum(p**a * log(p))."""
    return math.log(z) - exponent * s / z


def mixing_exponent(tokens: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                    steps: int = 6) -> float:
    """Exponent for ``tokens`` (one row per source) that meets the one target given.

    ``entropy``: the largest exponent whose mix has at least that entropy. ``max_repeats``: the
    smallest at which no source is passed over more than that many times as often as another.
    Each step tries seventeen exponents in one aggregation over the sources and keeps the
    interval that encloses the target; six steps give seven digits. Targets out of reach give
    the nearest end of [0, 1].
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    t = tokens.agg(F.sum("tokens").alias("all"), F.max("tokens").alias("most"), F.min("tokens").alias("least")).first()
    if t["all"] is None:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(steps):
        tried = [low + (high - low) * i / 16 for i in range(17)]
        if max_repeats is not None:
            flat = [(t["most"] / t["least"]) ** (1 - a) > max_repeats for a in tried]
        else:
            power = F.pow("p", "a")
            sums = (tokens.select((F.col("tokens") / t["all"]).alias("p"), F.explode(F.array(*map(F.lit, tried))).alias("a"))
                    .groupBy("a").agg(F.sum(power).alias("z"), F.sum(power * F.log("p")).alias("s")).collect())
            by = {r["a"]: mix_entropy(r["z"], r["s"], r["a"]) for r in sums}
            flat = [by[a] >= entropy - 1e-12 for a in tried]
        if all(flat) or not any(flat):
            return high if all(flat) else low
        low, high = tried[sum(flat) - 1], tried[sum(flat)]
    return low if entropy is not None else high


def draw(seed: int, turn: Column | int, key: Column) -> Column:
    """Uniform number in [0, 1) for a document in one pass: its place in that pass's permutation."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(turn) if isinstance(turn, int) else turn, key),
                  F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_passes(sizes: DataFrame, exponent: float, budget: float | None, seed: int) -> DataFrame:
    """Per source: ``source, full, cut, passes`` for ``sizes`` (``doc, source, tokens``).

    The source is passed over ``full`` times; of one more pass, documents drawn below ``cut``
    are used, as many as the rest of the source's budget pays for (the one that crosses the
    budget included). Without ``budget`` the most frequent source is passed over once exactly, so
    that no document is left out.
    """
    tokens = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    scale = tokens.agg(F.sum(F.pow("tokens", F.lit(exponent))).alias("z"), F.max("tokens").alias("most")).first()
    if scale["z"] is None:
        factor = 0.0
    elif budget is None:
        factor = scale["most"] ** (1 - exponent)
    else:
        factor = budget / scale["z"]
    # tokens ** exponent * factor is the source's budget; over tokens, its passes.
    passes = F.round(F.pow("tokens", F.lit(exponent - 1)) * factor, 9)
    plan = stored(tokens.select("source", passes.alias("passes"), F.floor(passes).cast("int").alias("full"),
                         ((passes - F.floor(passes)) * F.col("tokens")).alias("rest")))
    placed = sizes.join(broadcast_if_small(plan), "source").select(
        "source", "rest", "tokens", draw(seed, F.col("full"), F.col("doc")).alias("u"))
    placed = placed.withColumn("slice", F.floor(F.col("u") * SLICES))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (placed.groupBy("source", "slice").agg(F.sum("tokens").alias("held"), F.first("rest").alias("rest"))
              .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
              .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("held") >= F.col("rest"))))
    edge = placed.drop("rest").join(slices.drop("held"), ["source", "slice"])
    upto = Window.partitionBy("source").orderBy("u").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (edge.withColumn("at", F.col("before") + F.coalesce(F.sum("tokens").over(upto), F.lit(0)))
            .where(F.col("at") < F.col("rest")).groupBy("source").agg(F.max("u").alias("last")))
    return plan.join(cuts, "source", "left").select(
        "source", "full", "passes", F.coalesce(F.col("last") + 2.0 ** -53, F.lit(0.0)).alias("cut"))


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                budget: float | None = None, blocks: int = 64, seed: int = 0, key: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """Every use of every document: struct ``row`` (its columns), ``turn, block, place``.

    ``turn`` numbers the passes over the document's source from 0. Reading the blocks in order,
    and each by ascending ``place``, gives the training order. Tokens are words split at white
    space; a null or empty text counts one, so it keeps its place in the mix. A null source is a
    source of its own. Rows with equal keys are drawn together.
    """
    words = F.greatest(F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)), F.lit(1)).cast("long")
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))  # never null, so it joins
    sizes = stored(docs.select(F.col(key).alias("doc"), name.alias("source"), words.alias("tokens")))
    exponent = mixing_exponent(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), entropy, max_repeats)
    plan = stored(source_passes(sizes, exponent, budget, seed))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("doc"), name.alias("source"))
    used = F.col("full") + (draw(seed, F.col("full"), F.col("doc")) < F.col("cut")).cast("int")
    turns = (rows.join(broadcast_if_small(plan), "source").where(used > 0)
             .withColumn("turn", F.explode(F.sequence(F.lit(0), used - 1))))
    drawn = draw(seed, F.col("turn"), F.col("doc"))
    block = F.least(F.floor((F.col("turn") + drawn) / F.col("passes") * blocks), F.lit(blocks - 1)).cast("int")
    return turns.select("row", "turn", block.alias("block"),
                        F.xxhash64(F.lit(seed), F.lit("place"), "turn", "doc").alias("place"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training order over all ``documents``: no source seen over twice as often as another."""
    mixed = mix_sources(read_table(spark, source_dir, "documents"), max_repeats=2.0)
    return mixed.select("row.doc_id", "row.source", "turn", "block", "place")
