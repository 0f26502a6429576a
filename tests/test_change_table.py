"""Change tables: what a change writes, replays, compaction and interrupted changes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from restock.sinks.change_table import ChangeTable, newest_rows

SALES = "item string, month date, quantity double"
MONTHS = [dt.date(2021, m, 1) for m in range(1, 7)]


@pytest.fixture
def table(spark):
    return ChangeTable(spark, tempfile.mkdtemp(prefix="changes-"), newest_rows(["item", "month"]), compact_after=4)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_change_writes_only_its_own_month(spark, table):
    table.apply(spark.createDataFrame([(i, m, 1.0) for i in ("a", "b", None) for m in MONTHS], SALES), 0)
    table.apply(spark.createDataFrame([("a", MONTHS[2], 5.0), (None, MONTHS[2], 7.0)], SALES), 1)
    change = spark.read.parquet(f"{table.root}/changes/batch={1:012d}")
    assert {r.month for r in change.collect()} == {MONTHS[2]}
    assert sorted(os.listdir(table.root)) == ["changes"]
    expected = [(i, m, {"a": 5.0, None: 7.0}.get(i, 1.0) if m == MONTHS[2] else 1.0) for i in ("a", "b", None) for m in MONTHS]
    assert rows(table.read()) == sorted(expected, key=repr)


def test_replayed_changes_do_nothing_before_and_after_compaction(spark, table):
    for n in range(6):
        table.apply(spark.createDataFrame([("a", MONTHS[0], float(n)), ("b", MONTHS[n], 1.0)], SALES), n)
        table.apply(spark.createDataFrame([("a", MONTHS[0], 99.0)], SALES), n)
        assert rows(table.read()) == [("a", MONTHS[0], float(n)), *(("b", m, 1.0) for m in MONTHS[:n + 1])]
    assert [int(d[2:]) for d in os.listdir(f"{table.root}/base")] == [3]
    table.apply(spark.createDataFrame([("a", MONTHS[0], 99.0)], SALES), 1)
    assert table.read().count() == 7


def test_an_interrupted_change_is_not_seen_and_can_be_repeated(spark, table):
    good = spark.createDataFrame([("a", MONTHS[0], 1.0)], SALES)
    assert table.read() is None
    table.apply(good, 0)
    with pytest.raises(Exception):
        table.apply(good.withColumn("quantity", F.raise_error(F.lit("disk gone")).cast("double")), 1)
    assert rows(table.read()) == [("a", MONTHS[0], 1.0)]
    table.apply(good.withColumn("quantity", F.lit(2.0)), 1)
    assert rows(table.read()) == [("a", MONTHS[0], 2.0)]
