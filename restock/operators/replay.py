"""The reorder rule replayed over past sales: the stockouts and the stock it would have caused."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.config import DEFAULT
from restock.functions.dates import month_start

YEAR = 12
REPLAY_SCHEMA = ("item string, months long, demand double, lost double, stockout_months long, "
                 "ordered double, mean_stock double")


def reorder_target(year: list[float], cover_months: int = DEFAULT.cover_months) -> float:
    """The plan's reorder quantity after twelve months of net sales, or 0 if it is negative."""
    active = sum(q > 0 for q in year)
    return float(max(0, cover_months * round(int(sum(year)) / active))) if active else 0.0


def replay(net: list[float], lead_months: int = 2, cover_months: int = DEFAULT.cover_months) -> tuple | None:
    """Run the rule from the 13th month of `net` on; None if there is none.

    Opening stock is the first target.  Each month the order of `lead_months` ago arrives,
    stock serves demand, what is missing is lost, and stock plus open orders is filled up
    to the target.  Returns months, demand, lost, months with a loss, ordered, mean stock.
    """
    if len(net) <= YEAR:
        return None
    stock = reorder_target(net[:YEAR], cover_months)
    coming = deque([0.0] * lead_months)
    demand = lost = ordered = held = 0.0
    stockouts = 0
    for t in range(YEAR, len(net)):
        stock += coming.popleft()
        wanted = max(net[t], 0.0)
        missing = max(wanted - stock, 0.0)
        stock -= wanted - missing
        order = max(reorder_target(net[t - YEAR:t], cover_months) - stock - sum(coming), 0.0)
        coming.append(order)
        demand, lost, ordered, held = demand + wanted, lost + missing, ordered + order, held + stock
        stockouts += missing > 0
    months = len(net) - YEAR
    return months, demand, lost, stockouts, ordered, held / months


def reorder_rule_replay(monthly: DataFrame, items: DataFrame, end, lead_months: int = 2,
                        cover_months: int = DEFAULT.cover_months) -> DataFrame:
    """One row per plan item sold for over a year up to the month of `end`.

    `monthly` holds net quantity per item and month up to `end`.  Months are few, so an
    item's whole series is one array; months without lines count as 0.
    """
    if lead_months < 1:
        raise ValueError("lead_months must be at least 1")
    series = (monthly.join(items.select("item").distinct(), "item", "left_semi").groupBy("item")
              .agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "quantity"))).alias("net")))
    months = F.sequence("first", month_start(F.lit(end)), F.expr("interval 1 month"))
    series = series.select("item", F.transform(months, lambda m: F.coalesce(F.try_element_at("net", m), F.lit(0.0))).alias("net"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(item, *result) for item, net in zip(batch["item"], batch["net"])
                     if (result := replay(net.tolist(), lead_months, cover_months))]
            yield pd.DataFrame(found, columns=[c.split()[0] for c in REPLAY_SCHEMA.split(", ")])

    return series.mapInPandas(run, REPLAY_SCHEMA)
