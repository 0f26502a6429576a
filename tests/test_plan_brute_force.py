"""The plan on the odd tables against a Python assembly of its SQL-checked parts:
metrics, monthly sales, watch-listed order lines and the quote matrix."""

import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from restock import reports
from restock.operators.orders import (combination_shares, each_combination, po_combinations, po_quantity_choices,
                                      with_combinations)
from tests.helpers import canon, data_dir


def _expected(spark, d):
    metrics = [r.asDict() for r in reports.plan_metrics(spark, d).collect()]
    months = defaultdict(dict)
    for r in reports.monthly_sales(spark, d).collect():
        months[r.item][r.month] = r.quantity
    choices = defaultdict(lambda: defaultdict(set))
    for r in reports.po_quantities(spark, d).collect():
        if r.item is not None:
            choices[r.item][r.po_label].add(0.0 if r.quantity is None else r.quantity)
    quotes = defaultdict(dict)
    for r in reports.quote_matrix(spark, d).collect():
        quotes[r.item][r.quote_label] = r.mean_quantity
    rows = []
    for m in metrics:
        per_order = choices.get(m["item"], {})
        labels = sorted(per_order)
        for combo in itertools.product(*[sorted(per_order[lab]) for lab in labels]):
            rows.append((m["item"], m["item_name"], m["stock"], dict(zip(labels, combo)), months.get(m["item"], {}),
                         m["sales"], m["active_months"], m["avg_per_month"], m["months_supply"], m["reorder_qty"],
                         quotes.get(m["item"], {})))
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_plan_equals_assembled_parts(spark, folder):
    d = data_dir(folder)
    want = _expected(spark, d)
    got = [tuple(r) for r in reports.replenishment_plan(spark, d).collect()]
    assert canon(got) == canon(want)
    base = [tuple(r) for r in reports.base_plan(spark, d).collect()]
    assert canon(base) == canon([w[:-1] for w in want])


def test_plan_writers_round_trip(spark):
    d = data_dir("odd")
    snap = [tuple(r)[1:] for r in reports.plan_snapshot_write(spark, d).collect()]
    assert canon(snap) == canon([tuple(r) for r in reports.base_plan(spark, d).collect()])
    latest = [tuple(r) for r in reports.plan_latest_write(spark, d).collect()]
    assert canon(latest) == canon([tuple(r) for r in reports.replenishment_plan(spark, d).collect()])
    again = [tuple(r) for r in reports.plan_latest_write(spark, d).collect()]
    assert canon(again) == canon(latest)


def test_an_item_on_many_orders_gets_every_combination(spark):
    lines = [("23-1", f"order {i:02d}", q) for i in range(18) for q in (1.0, 2.0)]
    orders = po_combinations(po_quantity_choices(spark.createDataFrame(lines, "item string, po_label string, quantity double")))
    assert [(r.combinations, len(r.orders)) for r in orders.collect()] == [(2 ** 18, 18)]
    rows = with_combinations(orders)
    total = F.aggregate(F.map_values("po_qty"), F.lit(0.0), lambda a, q: a + q)
    found = rows.select(F.to_json("po_qty").alias("choice"), total.alias("total")).agg(
        F.count("*"), F.countDistinct("choice"), F.min("total"), F.max("total")).first()
    assert tuple(found) == (2 ** 18, 2 ** 18, 18.0, 36.0)


def test_combinations_are_passed_on_one_by_one(spark):
    # Made up: two quantities on each of 30 orders give over a billion rows, which would not fit into memory.
    lines = [("23-1", f"order {i:02d}", q) for i in range(30) for q in (1.0, 2.0)]
    orders = po_combinations(po_quantity_choices(spark.createDataFrame(lines, "item string, po_label string, quantity double")))
    first = with_combinations(orders).limit(3).collect()
    assert len({tuple(sorted(r.po_qty.items())) for r in first}) == 3 and all(len(r.po_qty) == 30 for r in first)


def _on_orders(spark, n, quantities=(1.0, 2.0)):
    lines = [("23-1", f"order {i:02d}", q) for i in range(n) for q in quantities]
    return po_combinations(po_quantity_choices(spark.createDataFrame(lines, "item string, po_label string, quantity double")))


def test_any_number_of_combinations_can_be_started(spark):
    # Made up: 2 ** 60 rows.  Even a list of their blocks would not fit into memory.
    first = with_combinations(_on_orders(spark, 60)).limit(3).collect()
    assert len({tuple(sorted(r.po_qty.items())) for r in first}) == 3 and all(len(r.po_qty) == 60 for r in first)


@pytest.mark.parametrize("block,shares,least", [(4, 3, 1), (5, 7, 50), (65_536, 10_000, 1_000)])
def test_shares_and_blocks_hold_each_combination_once(spark, block, shares, least):
    found = [tuple(v for _, v in sorted(r.po_qty.items()))
             for r in with_combinations(_on_orders(spark, 5, (1.0, 2.0, 3.0)), block, shares, least).collect()]
    assert sorted(found) == list(itertools.product((1.0, 2.0, 3.0), repeat=5))


def test_combinations_of_one_item_are_made_by_several_tasks(spark):
    rows = with_combinations(_on_orders(spark, 12))
    assert rows.select(F.spark_partition_id()).distinct().count() > 1


def test_an_items_orders_are_sent_to_each_task_once(spark):
    # Made up: 2 ** 60 rows.
    shares = combination_shares(_on_orders(spark, 60)).select("nth", "last", F.spark_partition_id().alias("task")).collect()
    assert len({s.task for s in shares}) == len(shares) == spark.sparkContext.defaultParallelism
    assert sum(s.last - s.nth + 1 for s in shares) == 2 ** 60


def test_the_last_of_very_many_combinations_are_exact(spark):
    last = combination_shares(_on_orders(spark, 60)).where(F.col("last") == 2 ** 60 - 1).withColumn("nth", F.col("last") - 1)
    found = [[q for _, q in sorted(r.po_qty.items())] for r in each_combination(last).collect()]
    assert sorted(found) == [[2.0] * 59 + [1.0], [2.0] * 60]
