"""People merged by e-mail address, prices rebuilt, and questions put to the reviews."""

from __future__ import annotations

import datetime as dt

from compare import diff, rows_of_duck, rows_of_spark
from conftest import data_dir, duck
from crumbline.operators.ordered import latest_value
from crumbline.plans import insights


def test_people_match_the_reachable_ids(spark):
    got = insights.customer_master(spark, data_dir("sf0.01"))
    totals = got.select("master_id", "customer_ids", "orders", "revenue")
    expected = rows_of_duck(duck(data_dir("sf0.01")), insights.CUSTOMER_MASTER_TOTALS_SQL)
    assert not diff(rows_of_spark(totals), expected)
    details = ["first_name", "last_name", "email_address", "address"]
    known = spark.read.parquet(data_dir("sf0.01") + "/sales_customers.parquet").select(details)
    assert got.select(details).exceptAll(known).count() == 0


def test_latest_value_over_days_and_ties(spark):
    def at(day, hour):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    known = spark.createDataFrame([("a", at(1, 9), 1), ("a", at(1, 9), 2), ("a", at(5, 12), 3), ("b", at(1, 1), 9)],
                                  "k string, t timestamp, v int")
    asked = [("a", at(1, 8)), ("a", at(1, 9)), ("a", at(3, 0)), ("a", at(5, 11)), ("a", at(5, 12)), ("c", at(5, 1))]
    got = latest_value(known, spark.createDataFrame(asked * 2, "k string, t timestamp"), ["k"], "t", "v")
    values = {(r.k, r.t.astimezone(dt.timezone.utc)): r.v for r in got.collect()}
    assert [values[a] for a in asked] == [None, 2, 2, 2, 3, None] and got.count() == len(asked)


def test_questions_ignore_case_order_and_punctuation(spark):
    def passages(question):
        found = insights.review_search(spark, data_dir("sf0.01"), [question]).drop("question")
        return sorted(found.collect(), key=repr)

    assert passages("slow service") == passages("SERVICE, slow?!") != []
    assert passages("") == []
