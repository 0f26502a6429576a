"""The five demand metrics of the plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.config import DEFAULT
from restock.functions.numeric import round_half_even, safe_divide, truncate_long
from restock.operators.demand import item_totals

METRIC_COLUMNS = ["sales", "active_months", "avg_per_month", "months_supply", "reorder_qty"]


def add_metrics(items: DataFrame, monthly: DataFrame, cfg=DEFAULT, keep: tuple[str, ...] = (),
                totals: DataFrame | None = None) -> DataFrame:
    """Attach sales, active months, monthly average, months of supply and reorder quantity.

    * sales: summed net monthly quantity, truncated toward zero (0 with no sales);
    * active_months: months whose net quantity is above 0;
    * avg_per_month: sales / active_months, halves to even, 0 when no active month;
    * months_supply: on-hand stock / avg_per_month, halves to even, 0 when the average is 0;
    * reorder_qty: cover_months times the average.

    Metrics are computed once per item on the aggregated monthly table, then joined;
    both sides hold one row per item, so the join never sees the sales lines.
    `totals` may be given precomputed (see `item_totals`); columns named in `keep`
    are carried through from it.
    """
    totals = item_totals(monthly) if totals is None else totals
    j = items.join(totals, "item", "left")
    sales = truncate_long(F.coalesce(F.col("net_quantity"), F.lit(0.0)))
    active = F.coalesce(F.col("active_months"), F.lit(0)).cast("long")
    avg = round_half_even(safe_divide(sales, active)).cast("long")
    return (j.withColumn("sales", sales)
            .withColumn("active_months", active)
            .withColumn("avg_per_month", avg)
            .withColumn("months_supply", round_half_even(safe_divide(F.col("stock"), F.col("avg_per_month"))))
            .withColumn("reorder_qty", F.col("avg_per_month") * F.lit(cfg.cover_months))
            .select(*items.columns, *keep, *METRIC_COLUMNS))
