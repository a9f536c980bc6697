"""Rows per key, attached to every row."""

from crumbline.operators.quality import count_per_key


def test_every_row_carries_the_number_of_rows_with_its_key(spark):
    rows = [(1, "a"), (2, "b"), (1, "c"), (None, "d"), (1, "a"), (None, "e")]
    got = count_per_key(spark.createDataFrame(rows, "id long, name string"), "id")
    assert got.columns == ["id", "name", "count"]
    assert sorted(tuple(r) for r in got.where("id is not null").collect()) == [
        (1, "a", 3), (1, "a", 3), (1, "c", 3), (2, "b", 1)]
    assert sorted(tuple(r) for r in got.where("id is null").collect()) == [(None, "d", 0), (None, "e", 0)]
