"""Shards of near-equal size that keep equal texts together.

Longest-processing-time scheduling: groups sorted by size, largest first, each go to the
shard with the least load, found through a heap. Only groups too large to average out are
scheduled singly. The many small ones are first gathered into a fixed number of bundles by
their hash, so the driver never sees more than a fixed number of items, whatever the data.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from crumbline.llm.tables import read_table

ROW_OVERHEAD = 16


def least_loaded(items: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of each ``(size, name)``: largest first, always to the least-loaded shard."""
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for size, name in sorted(items, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(heap)
        placed[name] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  bundles_per_shard: int = 250, slices: int = 256) -> DataFrame:
    """Every document, all columns kept, with its shard and slot: ``size, text_crc32, shard, slot`` are added.

    ``size`` is the text's UTF-8 bytes plus 16. Documents with equal texts share a shard; null
    and empty texts count as equal. Slots number the rows of a shard from 0 without gaps.
    Groups larger than one bundle's fair share are scheduled singly: at most
    ``shards * bundles_per_shard`` of them can exist. Numbering runs inside ``slices`` parts
    of each shard and is shifted by the counts of the parts before. Columns of ``docs`` that
    have the name of an added one are replaced.
    """
    spark = docs.sparkSession
    bytes_ = F.coalesce(F.encode(F.col(text), "UTF-8"), F.lit(b""))
    own = {f"own_{i}": c for i, c in enumerate(docs.columns) if c not in ("size", "text_crc32", "shard", "slot")}
    rows = docs.select(
        *[F.col(c).alias(name) for name, c in own.items()], F.col(key).alias("id"), (F.length(bytes_) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(bytes_).alias("text_crc32"), F.xxhash64(bytes_).alias("a"), F.xxhash64(F.lit(1), bytes_).alias("b"))
    n = shards * bundles_per_shard
    groups = rows.groupBy("a", "b").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    heavy = [(r["size"], ("group", r["a"], r["b"])) for r in groups.where(F.col("size") > total / n).collect()]
    bundles = (groups.where(F.col("size") <= total / n).groupBy(F.pmod("a", F.lit(n)).alias("bundle"))
               .agg(F.sum("size").alias("size")).collect())
    placed = least_loaded(heavy + [(r["size"], ("bundle", r["bundle"], 0)) for r in bundles], shards)

    def table(kind: str, names: list[str]) -> DataFrame:
        schema = T.StructType([T.StructField(c, T.LongType()) for c in names] + [T.StructField("shard", T.IntegerType())])
        return spark.createDataFrame(
            [(*name[1:1 + len(names)], s) for name, s in placed.items() if name[0] == kind], schema)

    # Both tables have at most `n` rows, so every executor can hold them.
    single = table("group", ["a", "b"]).withColumnRenamed("shard", "own_shard")
    shared = table("bundle", ["bundle"]).withColumnRenamed("shard", "bundle_shard")
    sharded = (rows.withColumn("bundle", F.pmod("a", F.lit(n)))
               .join(F.broadcast(single), ["a", "b"], "left").join(F.broadcast(shared), "bundle", "left")
               .select(*own, "id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"),
                       F.pmod(F.xxhash64("id", "a"), F.lit(slices)).cast("int").alias("part")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sharded.groupBy("shard", "part").agg(F.count("*").alias("rows"))
               .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    order = Window.partitionBy("shard", "part").orderBy("id", "text_crc32")
    return (sharded.withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(offsets), ["shard", "part"])
            .select(*[F.col(name).alias(c) for name, c in own.items()], "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` in 40 shards of near-equal bytes, equal texts together."""
    return assign_shards(read_table(spark, source_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
