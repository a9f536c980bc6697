"""Approximate reports: mergeable sketches built in one pass with partial aggregation.

Each sketch is built per partition before the shuffle and merged after it, so a franchise
or month holding a large share of the sales costs one sketch per partition, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.operators.sales import one_sale_per_id

# HyperLogLog with 2^14 registers: relative standard error about 0.8%, and exact counts
# for small sets (the sketch keeps the hashed items themselves until it fills up).
HLL_LG_K = 14


def distinct_estimate(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_distinct_customers_per_franchise(txn: DataFrame) -> DataFrame:
    rows = txn.where(F.col("franchiseID").isNotNull() & F.col("customerID").isNotNull())
    return rows.groupBy("franchiseID").agg(F.count(F.lit(1)).alias("sales_rows"),
                                           distinct_estimate("customerID").alias("approx_customers"))


def approx_monthly_active_customers(txn: DataFrame) -> DataFrame:
    rows = txn.where(F.col("customerID").isNotNull() & F.col("dateTime").isNotNull())
    return (rows.groupBy(F.year("dateTime").alias("year"), F.month("dateTime").alias("month"))
            .agg(distinct_estimate("customerID").alias("approx_active")))


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of sale totals per franchise (rank error 1/accuracy)."""
    rows = sales.where(F.col("franchiseID").isNotNull() & F.col("totalprice").isNotNull())
    q = F.percentile_approx(F.col("totalprice").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("franchiseID").agg(F.count(F.lit(1)).alias("n_sales"), q.alias("_q"))
            .select("franchiseID", "n_sales", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def bernoulli_keep(key: str, fraction: float, seed: int) -> F.Column:
    """A seeded draw per key value: kept with probability ``fraction``, the same on every rerun
    and on every copy of the key, whatever the partitioning."""
    u = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63))
    return u < F.lit(fraction)


def stratified_sample(txn: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each sale kept independently with probability ``fraction`` (so every franchise is
    represented in proportion). The draw is taken on the sale id before collapsing copies,
    so only the sampled sales are shuffled."""
    drawn = txn.where(bernoulli_keep("transactionID", fraction, seed))
    sales = one_sale_per_id(drawn, ["franchiseID", "dateTime", "totalprice"])
    return (sales.where(F.col("franchiseID").isNotNull())
            .select("transactionID", "franchiseID", "dateTime",
                    F.col("totalprice").cast("double").alias("totalprice")))


# ---------------------------------------------------------------- heavy hitters
def approx_heavy_customers(txn: DataFrame, share: float = 0.001, slack: float = 0.0005) -> DataFrame:
    """Customers holding at least ``share`` of the sales rows, in one pass over the rows.

    A frequent-items sketch of m counters overcounts by at most 3.5 / m of the rows, so with
    8 / ``slack`` counters every customer at ``share`` appears, none under ``share - slack``
    does, and estimates are within ``slack``.
    """
    tracked = int(8 / slack)
    most = min(int(1 / (share - slack)) + 1, tracked)
    sketch = (txn.where(F.col("customerID").isNotNull())
              .agg(F.call_function("approx_top_k", F.col("customerID"), F.lit(most), F.lit(tracked)).alias("top"),
                   F.count(F.lit(1)).alias("total")))
    return (sketch.select("total", F.inline("top").alias("customerID", "est_rows"))
            .where(F.col("est_rows") >= share * F.col("total")).select("customerID", "est_rows"))
