"""Jobs without an exact SQL statement, checked against brute force on the collected rows
(pandas) or against their stated error bounds."""

from __future__ import annotations

import itertools
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from crumbline.operators import approx, identity
from crumbline.operators.ordered import prior_max, sessions
from crumbline.operators.ranking import rank_desc
from crumbline.operators.reviews import review_near_duplicates
from crumbline.plans import insights
from crumbline.sources.files import read_source


@pytest.fixture(scope="module")
def raw(spark):
    return read_source(spark, data_dir("sf0.01"), "sales_transactions")


def test_rank_matches_pandas(spark):
    values = [5.0, 3.0, 5.0, None, 1.0, 3.0, 3.0, 9.0] * 40
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v double")
    got = {r.k: r.r for r in rank_desc(df, "v", "r", buckets=4).collect()}
    pdf = pd.DataFrame({"v": values})
    want = pdf["v"].rank(method="min", ascending=False)
    for i, w in enumerate(want):
        assert (got[i] is None) if math.isnan(w) else got[i] == int(w)


def test_prior_max_and_sessions_match_pandas(spark):
    sales = insights.sales(spark, data_dir("odd"), ["customerID", "dateTime"]).where("dateTime is not null")
    pdf = sales.toPandas().sort_values("transactionID")
    pdf["want"] = pdf["dateTime"].cummax().shift(1)
    got = prior_max(sales, "transactionID", "dateTime", "p", buckets=16).toPandas().sort_values("transactionID")
    assert (got["p"].isna().values == pdf["want"].isna().values).all()
    assert (got["p"].dropna().values == pdf["want"].dropna().values).all()

    rows = sales.where("customerID is not null")
    got = sessions(rows, "customerID", "dateTime", "transactionID", 1800).toPandas()
    p = got.sort_values(["customerID", "dateTime", "transactionID"]).copy()
    gap = p.groupby("customerID")["dateTime"].diff() > pd.Timedelta(minutes=30)
    first = p.groupby("customerID").cumcount() == 0
    p["want"] = (gap | first).astype(int).groupby(p["customerID"]).cumsum()
    assert (p["want"].values == p["session_no"].values).all()


def test_card_clusters_match_union_find(spark, raw):
    got = {r.customerID: (r.cluster_id, r.cluster_size)
           for r in identity.card_identity_clusters(raw).collect()}
    edges = raw.where("customerID is not null and cardNumber is not null") \
        .select("customerID", "cardNumber").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_card = {}
    for c, card in edges:
        by_card.setdefault(card, []).append(c)
    for members in by_card.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in {c for members in by_card.values() if len(members) > 1 for c in members}:
        groups.setdefault(find(c), set()).add(c)
    want = {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}
    assert got == want


def test_near_duplicates_find_every_close_pair(spark):
    reviews = insights._reviews(spark, data_dir("sf0.1"))
    got = {(r.new_id_a, r.new_id_b): r.jaccard for r in review_near_duplicates(reviews).collect()}
    texts = {}
    for r in reviews.where("review is not null").collect():
        texts.setdefault(r.new_id, r.review)
    shingles = {}
    for k, t in texts.items():
        w = [x for x in re.split(r"[^\w]|[\d_]", t.lower()) if x]
        if len(w) >= 3:
            shingles[k] = {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    for a, b in itertools.combinations(sorted(shingles), 2):
        j = len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        if j >= 0.9:
            assert (a, b) in got
    assert all(j >= 0.7 for j in got.values())


def test_distinct_estimates_within_bounds(spark, raw):
    got = {r.franchiseID: r.approx_customers
           for r in approx.approx_distinct_customers_per_franchise(raw).collect()}
    exact = {r.franchiseID: r.n for r in raw.where("franchiseID is not null and customerID is not null")
             .groupBy("franchiseID").agg(F.count_distinct("customerID").alias("n")).collect()}
    for f, n in exact.items():
        assert got[f] == n if n < 100 else abs(got[f] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    sales = insights.sales(spark, data_dir("sf0.01"), ["franchiseID", "totalprice"])
    got = {r.franchiseID: r for r in approx.approx_order_value_quantiles(sales).collect()}
    pdf = sales.where("franchiseID is not null and totalprice is not null").toPandas()
    for f, g in pdf.groupby("franchiseID"):
        v = g["totalprice"].astype(float)
        n = len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = got[f][col]
            assert (v < x).sum() <= (q + 0.01) * n and (v <= x).sum() >= (q - 0.01) * n


def test_heavy_hitters_within_bounds(spark, raw):
    got = {r.customerID: r.est_rows for r in approx.approx_heavy_customers(raw).collect()}
    rows = raw.where("customerID is not null")
    n = rows.count()
    counts = {r.customerID: r["count"] for r in rows.groupBy("customerID").count().collect()}
    for c, k in counts.items():
        if k >= 0.001 * n:
            assert c in got
        if k < 0.0005 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.0005 * n


def test_sample_is_real_repeatable_and_proportional(spark, raw):
    first = approx.stratified_sample(raw)
    a = {tuple(r) for r in first.collect()}
    assert a == {tuple(r) for r in approx.stratified_sample(raw).collect()}
    sales = insights.sales(spark, data_dir("sf0.01"), ["franchiseID", "dateTime", "totalprice"])
    real = {r.transactionID: r for r in sales.collect()}
    for t, f, d, p in a:
        assert real[t].franchiseID == f and real[t].dateTime == d
    per = pd.Series([f for _, f, _, _ in a]).value_counts()
    sizes = sales.where("franchiseID is not null").groupBy("franchiseID").count().toPandas()
    for f, n in zip(sizes["franchiseID"], sizes["count"]):
        k = int(per.get(f, 0))
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
