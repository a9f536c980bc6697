"""Late sales are found inside a batch, by the order of their ids."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from crumbline.streaming import feeds


def test_a_sale_far_behind_earlier_arrivals_of_its_batch_is_late(spark):
    start = dt.datetime(2024, 1, 1)
    hours = {1: 0, 2: 100, 3: 27, 4: 29, 5: 101, None: 0}
    rows = [(i, start + dt.timedelta(hours=h)) for i, h in hours.items()]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    (spark.createDataFrame(rows, "transactionID long, dateTime timestamp").coalesce(1)
     .write.parquet(os.path.join(folder, "sales_transactions.parquet")))
    got = feeds.stream_late_sale_monitor(spark, folder).collect()
    assert [(r.batch_rows, r.late_rows) for r in got] == [(6, 1)]
