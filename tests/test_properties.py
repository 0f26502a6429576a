"""Property tests: plan metrics on random small inputs equal a direct computation of the
rules, and do not depend on how Spark partitions the work."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from restock import reports
from tests.builders import item, pages, sale, write_folder

START, END = dt.datetime(2021, 1, 1), dt.datetime(2021, 4, 30)
ITEMS = ["23-1", "23-2", "23-3", "23-X4", "24-5"]
INSTANTS = [dt.datetime(2020, 12, 31, 23), START, dt.datetime(2021, 2, 14, 10), dt.datetime(2021, 3, 31),
            END, dt.datetime(2021, 4, 30, 0, 0, 1), dt.datetime(2021, 5, 2)]

line = st.tuples(st.sampled_from(ITEMS + [None]), st.one_of(st.none(), st.integers(-20, 40).map(float)),
                 st.sampled_from(INSTANTS))
stock = st.tuples(*[st.integers(-5, 60) for _ in ITEMS[:3]])


def _expected(lines, stocks):
    monthly = defaultdict(float)
    for it, q, when in lines:
        if it is not None and START <= when <= END:
            monthly[(it, (when.year, when.month))] += 0.0 if q is None else q
    out = {}
    for it, s in zip(ITEMS[:3], stocks):
        months = [v for (i, _), v in monthly.items() if i == it]
        sales = math.trunc(sum(months))
        active = sum(1 for v in months if v > 0)
        avg = round(sales / active) if active else 0
        supply = float(round(s / avg)) if avg else 0.0
        out[it] = (sales, active, avg, supply + 0.0, 3 * avg)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, max_size=25), stocks=stock)
def test_metrics_follow_the_rules(spark, lines, stocks):
    # made-up catalogue and sales lines drawn by the property test
    catalogue = [item(it, f"name {it}", s) for it, s in zip(ITEMS[:3], stocks)] + [item("23-X4", "x", 1)]
    recent = [sale(it, q, when) for it, q, when in lines]
    d = write_folder(spark, item_pages=[pages(catalogue)], invoice_recent=recent,
                     report_window=[(START, END)])
    want = _expected(lines, stocks)
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got = {r.item: (r.sales, r.active_months, r.avg_per_month, r.months_supply, r.reorder_qty)
               for r in reports.plan_metrics(spark, d).collect()}
        assert got == want
    spark.conf.set("spark.sql.shuffle.partitions", "4")
