"""Misspelt items, item history, service levels, totals and published versions, on made-up rows."""

import datetime as dt
import itertools
import os
import random
import tempfile

import numpy as np
import pytest

from restock import reports
from restock.operators.item_history import item_history, items_at
from restock.operators.service_level import demand_quantile
from restock.operators.spelling import misspelt_items
from restock.operators.segmentation import item_segmentation
from restock.sources.items import item_entries
from tests import builders
from tests.helpers import canon, data_dir

DAYS = [dt.datetime(2021, 1, d) for d in range(1, 9)]


def one_slip(a, b):
    cut = lambda t: {t[:i] + t[i + 1:] for i in range(len(t))}
    return b in cut(a) or a in cut(b) or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def test_misspelt_items_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("ab1é😀 ") for _ in range(rng.randrange(6)))
    numbers, sold = [word() for _ in range(60)] + [None], [word() for _ in range(300)] + [None, "x" * 5000]
    sales = spark.createDataFrame([(t, rng.choice([None, 1.0, -2.0])) for t in sold], "item string, quantity double")
    found = misspelt_items(sales, spark.createDataFrame([(n,) for n in numbers], "number string")).collect()
    known = {n for n in numbers if n is not None}
    expected = {t: sorted(n for n in known if one_slip(t, n)) for t in set(sold) - known - {None}}
    assert {r.item: r.candidates for r in found} == {t: n for t, n in expected.items() if n}
    assert {r.item: r.lines for r in found} == {r.item: sold.count(r.item) for r in found}


def pages_of(*states, page_ids=itertools.repeat("p")):
    return [builders.pages(items, page_id=f"{p}{i}", fetched=day) for i, (p, (day, items)) in enumerate(zip(page_ids, states))]


def test_item_history_periods(spark):
    lamp = lambda stock, **more: builders.item("23-1", "Lamp", stock, **more)
    landed = pages_of((DAYS[0], [lamp(5)]), (DAYS[1], [lamp(5)]), (DAYS[2], [lamp(7), lamp(8), builders.item(None, "?", 1)]), (DAYS[2], []),
                      (DAYS[4], [lamp(8, price=None)]), (DAYS[4], [lamp(9), lamp(5)]), (DAYS[5], [builders.item("23-2", None, 1)]))
    from restock import schemas

    def history(rows):
        return item_history(item_entries(spark.createDataFrame(rows, schemas.ITEM_PAGES), position=True))

    periods = sorted((r.number, r.valid_from, r.valid_to, r.on_hand) for r in history(landed).collect())
    assert periods == [("23-1", DAYS[0], DAYS[2], 5.0), ("23-1", DAYS[2], DAYS[4], 8.0), ("23-1", DAYS[4], None, 5.0),
                       ("23-2", DAYS[5], None, 1.0)]
    assert canon(history(landed[::-1] + landed[:3]).collect()) == canon(history(landed).collect())
    for day, stock in zip(DAYS, [5, 5, 8, 8, 5, 5]):
        assert [r.on_hand for r in items_at(history(landed), day).where("number = '23-1'").collect()] == [stock]
    assert items_at(history(landed), dt.datetime(2020, 1, 1)).count() == 0


@pytest.mark.parametrize("monthly, months", [([0, 0, 0, 10], 3), ([1, 2, 3, 4, 5, 6], 4), ([2.5] * 12, 5), ([0] * 11 + [100], 2)])
def test_quantiles_match_exact_probabilities(monthly, months):
    sums = np.array([sum(c) for c in itertools.product(monthly, repeat=months)]) if len(monthly) ** months < 1e6 else np.array([12.5])
    target = demand_quantile(np.array(monthly, float), months, 0.95, 11)
    assert (sums <= target).mean() >= 0.94 and (sums < target).mean() <= 0.96
    assert target == demand_quantile(np.array(monthly, float), months, 0.95, 11)


def test_service_level_follows_lead_time_rows(spark):
    found = reports.service_level_reorder_qty(spark, data_dir("sf0.001")).collect()
    lead = {(r.item, r.item_name, r.stock): r for r in reports.lead_time_reorder_qty(spark, data_dir("sf0.001")).collect()}
    assert len(found) == len(lead) > 0
    for r in found:
        assert r.months == -(-(3 * 30 + (lead[r.item, r.item_name, r.stock].lead_days or 0)) // 30)
        assert r.safe_reorder == max(r.target - (r.stock or 0) - r.incoming, 0)


def test_segments_of_no_sales(spark):
    none = spark.createDataFrame([], "item string, quantity double, invoice_date timestamp_ntz")
    assert item_segmentation(none).collect() == []


def test_plan_versions_equal_plans_of_shorter_windows(spark):
    folder = data_dir("sf0.001")
    found = reports.plan_versions(spark, folder)
    assert [r.version for r in found.select("version").distinct().orderBy("version").collect()] == [
        dt.date(2024, 6, 30), dt.date(2024, 7, 31), dt.date(2024, 8, 31)]
    from restock.operators.metrics import add_metrics
    from restock.plans.inputs import Inputs
    july = Inputs(spark, folder, window=(dt.datetime(2023, 9, 1), dt.datetime(2024, 7, 31)))
    assert canon(found.where("version = '2024-07-31'").drop("version").collect()) == canon(add_metrics(july.plan_items(), july.monthly()).collect())
