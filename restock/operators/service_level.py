"""Reorder quantities that avoid a stockout with a given probability."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.config import DEFAULT
from restock.functions.dates import month_start
from restock.functions.numeric import no_negative_zero
from restock.operators.buying import DAYS_PER_MONTH

DRAWS = 50_000


@lru_cache(maxsize=32)
def _draws(kinds: int, months: int, seed: int) -> np.ndarray:
    """Random months for each draw; all items share them, so equal items get equal quantities."""
    return np.random.default_rng([seed, kinds, months]).integers(0, kinds, (months, DRAWS))


def demand_quantile(monthly: np.ndarray, months: int, service: float, seed: int) -> float:
    """The smallest quantity that covers the demand of that many months in a share `service` of the draws.

    With 50,000 draws the probability is met to within half a percent.
    """
    total = np.zeros(DRAWS)
    for month in _draws(len(monthly), months, seed):
        total += monthly[month]
    nth = int(np.ceil(service * DRAWS)) - 1
    return float(np.partition(total, nth)[nth])


def service_level_reorder_qty(lead_time: DataFrame, monthly: DataFrame, start, end, service: float = 0.95,
                              review_months: float = DEFAULT.cover_months, seed: int = 11) -> DataFrame:
    """What to order of each plan row so that stock lasts until the next order arrives.

    `lead_time` are rows of `lead_time_reorder_qty`.  Demand until then is the sum of as many
    random months of the window as it takes, in which months without sales count as 0.
    """
    window = F.sequence(month_start(F.lit(start)), month_start(F.lit(end)), F.expr("interval 1 month"))
    sold = monthly.groupBy("item").agg(F.map_from_entries(F.collect_list(F.struct("month", "quantity"))).alias("sold"))
    months = F.ceil(F.lit(review_months) + F.coalesce("lead_days", F.lit(0.0)) / DAYS_PER_MONTH)

    @F.pandas_udf("double")
    def target(demand: pd.Series, months: pd.Series) -> pd.Series:
        return pd.Series([demand_quantile(np.asarray(d, float), int(m), service, seed) for d, m in zip(demand, months)], dtype=float)

    rows = lead_time.join(sold, "item", "left").withColumn("months", months).withColumn(
        "demand", F.transform(window, lambda m: F.greatest(F.coalesce(F.col("sold")[m], F.lit(0.0)), F.lit(0.0))))
    need = F.col("target") - F.coalesce("stock", F.lit(0.0)) - F.col("incoming")
    return rows.withColumn("target", target("demand", "months")).select(
        "item", "item_name", "stock", "incoming", "months", "target", no_negative_zero(F.greatest(need, F.lit(0.0))).alias("safe_reorder"))
