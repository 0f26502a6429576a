"""Approximate reports against exact brute force; components against union-find; forecast backtest."""

import math
from collections import Counter, defaultdict

import pytest

from restock import reports
from restock.operators.forecast import backtest, history_monthly
from restock.plans.inputs import Inputs
from tests.helpers import data_dir

FOLDERS = ["sf0.001", "odd"]


def _window_lines(spark, d):
    return Inputs(spark, d).window_lines().collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers(spark, folder):
    d = data_dir(folder)
    exact = defaultdict(set)
    for r in _window_lines(spark, d):
        exact[r.item]
        if r.customer is not None:
            exact[r.item].add(r.customer)
    got = {r.item: r.approx_customers for r in reports.approx_distinct_customers_per_item(spark, d).collect()}
    assert set(got) == set(exact)
    for k, s in exact.items():
        n = len(s)
        if n <= 50:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.10 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_invoices(spark, folder):
    d = data_dir(folder)
    exact = defaultdict(set)
    for r in _window_lines(spark, d):
        exact[r.invoice_date.date().replace(day=1)].add(r.invoice_no)
    got = {r.month: r.approx_invoices for r in reports.approx_distinct_invoices_per_month(spark, d).collect()}
    assert set(got) == set(exact)
    for m, s in exact.items():
        assert abs(got[m] - len(s)) <= 0.02 * len(s)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles(spark, folder):
    d = data_dir(folder)
    vals = defaultdict(list)
    for r in _window_lines(spark, d):
        if r.quantity is not None:
            vals[r.item].append(r.quantity)
    got = {r.item: r for r in reports.approx_quantity_quantiles(spark, d).collect()}
    assert set(got) == set(vals)
    for k, v in vals.items():
        v.sort()
        n = len(v)
        tol = math.ceil(0.01 * n)
        assert got[k].lines == n
        for q, val in [(0.5, got[k].p50), (0.9, got[k].p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, folder):
    d = data_dir(folder)
    lines = _window_lines(spark, d)
    counts, n = Counter(r.item for r in lines), len(lines)
    got = {r.item: r.share for r in reports.heavy_hitter_items(spark, d).collect()}
    phi = 0.01
    for k, c in counts.items():
        if c / n >= phi:
            assert k in got
        if c / n < 0.9 * phi:
            assert k not in got
    for k, s in got.items():
        assert abs(s - counts[k] / n) <= 0.1 * phi


def test_sample_is_reproducible_and_sized(spark):
    d = data_dir("odd")
    a = sorted(map(tuple, reports.sampled_line_audit(spark, d).collect()), key=repr)
    b = sorted(map(tuple, reports.sampled_line_audit(spark, d).collect()), key=repr)
    assert a == b
    per_month = Counter(r.invoice_date.date().replace(day=1) for r in _window_lines(spark, d))
    got = Counter(r[-1] for r in a)
    for m, n in per_month.items():
        f = 0.01
        assert abs(got.get(m, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def _union_find_clusters(entries):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(set)
    for e in entries:
        if e.number is None:
            continue
        find(e.number)
        if e.uid is not None:
            by_key["U:" + e.uid].add(e.number)
        if e.barcode_present and e.barcode:
            by_key["B:" + e.barcode].add(e.number)
    for nums in by_key.values():
        nums = sorted(nums)
        for x in nums[1:]:
            ra, rb = find(nums[0]), find(x)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for x in list(parent):
        comp[find(x)].append(x)
    out = {}
    for members in comp.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_clusters(spark, folder):
    d = data_dir(folder)
    want = _union_find_clusters(Inputs(spark, d).entries().collect())
    got = {r.number: (r.cluster_id, r.cluster_size) for r in reports.item_identity_clusters(spark, d).collect()}
    assert got == want


def test_identity_clusters_chain(spark):
    """A chain a-b-c-d linked alternately by UID and barcode collapses to one component."""
    from tests.builders import item, pages, write_folder

    made_up = [item("23-a", "n", 1, uid="U1", barcode="B1"), item("23-b", "n", 1, uid="U1", barcode="B2"),
               item("23-c", "n", 1, uid="U3", barcode="B2"), item("23-d", "n", 1, uid="U3", barcode="B4"),
               item("23-e", "n", 1, uid="U5", barcode="")]
    d = write_folder(spark, item_pages=[pages(made_up)])
    got = {r.number: (r.cluster_id, r.cluster_size) for r in reports.item_identity_clusters(spark, d).collect()}
    assert got == {n: ("23-a", 4) for n in ["23-a", "23-b", "23-c", "23-d"]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_beats_active_month_average(spark, folder):
    inp = Inputs(spark, data_dir(folder))
    import datetime as dt

    last = dt.date(inp.end.year, inp.end.month, 1)
    ours, base = backtest(history_monthly(inp.sales(), inp.end), inp.plan_items(), last)
    assert ours <= base


def test_forecast_shape(spark):
    d = data_dir("sf0.001")
    rows = reports.demand_forecast(spark, d).collect()
    assert all(r.forecast >= 0 for r in rows)
    months = sorted({r.month for r in rows})
    assert [(m.year, m.month) for m in months] == [(2024, 9), (2024, 10), (2024, 11)]


def test_sample_ignores_partitioning(spark):
    d = data_dir("odd")
    a = sorted(map(tuple, reports.sampled_line_audit(spark, d).collect()), key=repr)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = sorted(map(tuple, reports.sampled_line_audit(spark, d).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert a == b and len(a) > 0


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_top_customers_exact_for_any_bucketing(spark, buckets):
    from restock.operators.sales_analysis import top_customers_per_item

    lines = Inputs(spark, data_dir("odd")).window_lines()
    per = defaultdict(lambda: defaultdict(float))
    for r in lines.collect():
        if r.customer is not None:
            per[r.item][r.customer] += 0.0 if r.quantity is None else r.quantity
    want = set()
    for it, cs in per.items():
        for c, q in cs.items():
            rank = 1 + sum(1 for x in cs.values() if x > q)
            if rank <= 3:
                want.add((it, c, rank))
    got = {(r.item, r.customer, r.rank) for r in top_customers_per_item(lines, 3, buckets).collect()}
    assert got == want


def test_candidate_groups_is_exact(spark):
    """Two-phase grouping: keeping every hash gives every row back; the exact result is unchanged."""
    from pyspark.sql import functions as F

    from restock.operators.sales_analysis import candidate_groups

    # made-up rows with nulls in different positions (they hash alike by design)
    df = spark.createDataFrame([("a", None, 1), (None, "a", 1), ("a", None, 1), ("b", "b", 2)], "x string, y string, n int")
    all_rows = candidate_groups(df, ["x", "y", "n"], lambda g: g["c"] > 0, c=F.lit(True))
    assert sorted(map(tuple, all_rows.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    repeated = candidate_groups(df, ["x", "y", "n"], lambda g: g["c"] > 1, c=F.lit(True))
    exact = repeated.groupBy("x", "y", "n").count().where("count > 1").collect()
    assert [tuple(r) for r in exact] == [("a", None, 1, 2)]


def test_lines_without_copies_are_not_shuffled(spark):
    from restock.operators.sales_analysis import candidate_groups

    df = spark.range(2000).selectExpr("id % 1990 as x", "'made up' as y")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many copies to send around
    try:
        found = candidate_groups(df, ["x", "y"], lambda g: g["c"] > 1, c=df["x"].isNotNull())
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
        rows = [r.x for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert len(rows) < 40 and all(rows.count(x) == 2 for x in range(10))


def test_invoice_summary_does_not_copy_lines_to_count_apart(spark):
    from restock.operators.sales_analysis import invoice_summary

    # Made-up lines; one invoice has no number, and one neither customer nor item.
    df = spark.createDataFrame(
        [("recent", "1", "a", "x", 2.0, 1.0, 5), ("recent", "1", "b", "x", None, 1.0, 3), ("recent", "1", "b", None, 1.0, None, 4),
         ("history", "1", "a", "y", 1.0, 1.0, 1), ("recent", None, "a", "x", 4.0, 2.0, 2), ("recent", "2", None, None, None, None, 7)],
        "source string, invoice_no string, customer string, item string, quantity double, amount double, invoice_date int")
    found = invoice_summary(df)
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.columns == ["source", "invoice_no", "lines", "quantity", "amount", "first_date", "customers", "items"]
    assert {tuple(r) for r in found.collect()} == {
        ("recent", "1", 3, 3.0, 2.0, 3, 2, 1), ("history", "1", 1, 1.0, 1.0, 1, 1, 1),
        ("recent", None, 1, 4.0, 2.0, 2, 1, 1), ("recent", "2", 1, 0.0, 0.0, 7, 0, 0)}
