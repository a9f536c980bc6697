"""A Merkle manifest: one root digest for a whole dataset, and for every row a proof that it belongs.

Rows are leaves. In each group they are ordered by key, and every run of consecutive nodes becomes
the digest of its digests until one is left; the groups' roots are combined in the same way. With a row,
its proof and the published root alone, anyone can check that the row is unchanged.

A leaf's rank, written in base ``fanout``, is its path in the tree. Grouping its digits away one after
the other nests the children in their parents, inside blocks of a few thousand leaves that sit
in one partition. Block roots are the leaves of the same step one storey up. On the way
down the nested rows are exploded again, each child with the digests of its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crumbline.llm.tables import broadcast_if_small, partitions, stored

#: One level of a proof: the digests of the siblings before and after a node, as text.
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over values, each as its length in UTF-8 bytes, a colon and its text; ``-`` for a null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level.left, node, level.right), 256))


def sibling_digest(proof: Column) -> Column:
    """SHA-256 over all sibling digests of a proof, from the leaf upwards, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.left, level.right)), ""), 256)


def ranked(leaves: DataFrame) -> DataFrame:
    """``tree, place, size`` for each leaf: its group's number, its rank in it from 0, and the group's size.

    Rows are sorted by ranges; a rank is the place in the range plus the group's rows in earlier ranges.
    """
    order = ["group", "key", "hash"]
    parts = stored(leaves.repartitionByRange(partitions(leaves.sparkSession), *order).sortWithinPartitions(*order)
                   .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each group in each range.
    spans = (parts.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
             .select(F.col("group").alias("group_"), F.col("part").alias("part_"),
                     (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("rows").over(group).alias("size"),
                     (F.dense_rank().over(Window.orderBy("group")) - 1).cast("long").alias("tree")))
    return (parts.join(broadcast_if_small(stored(spans)), F.col("group").eqNullSafe(F.col("group_")) & (F.col("part") == F.col("part_")))
            .select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "hash", "data"))


def rolled_up(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row for each block of ``fanout ** levels`` nodes, its children nested ``levels`` deep in ``kids``."""
    digits = [f"digit_{i}" for i in range(levels)]
    rows = nodes.select(
        "tree", F.floor(F.col("place") / fanout ** levels).alias("block"), "size", "hash", F.col("data").alias("kids"),
        *[(F.floor(F.col("place") / fanout ** i) % fanout).cast("int").alias(d) for i, d in enumerate(digits)])
    rows = rows.repartition("tree", "block")  # all groupings below stay inside these partitions
    for i, digit in enumerate(digits):
        rows = (rows.groupBy("tree", "block", "size", *digits[i + 1:])
                .agg(F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "hash", "kids"))).alias("kids"))
                .withColumn("hash", F.when(F.col("size") > fanout ** i, F.sha2(F.array_join("kids.hash", ""), 256))
                            .otherwise(F.col("kids")[0]["hash"])))
    return rows


def with_proofs(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``tree, place, data, hash, subroot, root, proof`` for nodes of ``tree, place, size, hash, data``."""
    width = fanout ** levels
    blocks = stored(rolled_up(nodes, fanout, levels))
    most, last = blocks.agg(F.max("size"), F.max("tree")).first()
    none = F.lit(None).cast("string").alias("data")
    path = F.struct("subroot", "root", "proof").alias("path")
    if (most or 0) > width:  # blocks are the nodes of a smaller tree
        above = with_proofs(blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"),
                                          "hash", none), fanout, levels).select("tree", F.col("place").alias("block"), path)
    elif last:  # one block a tree: their roots are the leaves of the last tree
        above = with_proofs(blocks.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                          F.lit(last + 1).alias("size"), "hash", none), fanout, levels)
        above = above.withColumn("subroot", F.col("hash")).select(
            F.col("place").alias("tree"), F.lit(0).cast("long").alias("block"), path)
    else:
        above = blocks.withColumns({"subroot": F.col("hash"), "root": F.col("hash"), "proof": F.array().cast(PROOF)}).select(
            "tree", "block", path)
    # Each block meets its own way up in one grouping.
    rows = (blocks.select("tree", "block", "size", "kids").unionByName(above, allowMissingColumns=True)
            .groupBy("tree", "block").agg(*[F.any_value(c, True).alias(c) for c in ("size", "kids", "path")])
            .select("tree", F.col("block").alias("place"), "size", "kids", "path.*"))
    for i in reversed(range(levels)):
        kids, hashes = F.col("kids"), F.col("kids.hash")
        beside = F.transform(kids, lambda kid, at: F.struct(
            kid.alias("kid"), F.array_join(F.slice(hashes, 1, at), "").alias("left"),
            F.array_join(F.slice(hashes, at + 2, fanout), "").alias("right")))
        level = F.array(F.struct("child.left", "child.right"))
        rows = rows.withColumn("child", F.explode(beside)).select(
            "tree", (F.col("place") * fanout + F.col("child.kid.digit")).alias("place"), "size", "subroot", "root",
            F.when(F.col("size") > fanout ** i, F.concat(level, "proof")).otherwise(F.col("proof")).alias("proof"),
            F.col("child.kid.hash").alias("hash"), F.col("child.kid.kids").alias("kids"))
    return rows.withColumnRenamed("kids", "data")


def manifest(docs: DataFrame, covered: Sequence[str], group: str = "lang", key: str = "doc_id",
             keep: Sequence[str] = (), fanout: int = 8, levels: int = 4) -> DataFrame:
    """``<key>, <keep...>, leaf, subroot, root, proof`` for every row of ``docs``.

    ``leaf`` is the digest of the ``covered`` columns, ``subroot`` that of the row's group, ``root`` that of
    the dataset. ``proof`` lists the siblings on every level from leaf to root (see ``folded_root``).
    ``keep`` names further columns to carry along; maps can't be.

    Null values have a digest of their own. A null group is a group and comes first, rows without a key
    come first in their group. Rows that share a key are ordered by their digests, so equal tables have equal
    roots however they are stored; equal rows are leaves of their own. An empty table has no rows and no root.
    A group may hold any share of the rows, but the list of groups should fit into one task.
    """
    leaves = stored(docs.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf_digest(*map(F.col, covered)).alias("hash"),
                                F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)]).alias("data")))
    return with_proofs(ranked(leaves), fanout, levels).select(
        F.col("data.key").alias(key), *[F.col(f"data.keep_{i}").alias(c) for i, c in enumerate(keep)],
        F.col("hash").alias("leaf"), "subroot", "root", "proof")
