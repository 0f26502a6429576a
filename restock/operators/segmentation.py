"""Demand segments for buying policy: k-means over per-item demand features.

Features per item, all from the sales history: log of total net volume,
coefficient of variation of monthly demand, seasonal amplitude (spread of the
month-of-year means relative to the overall mean) and return rate.  Features are
standardised and clustered with Spark ML's distributed k-means; segments are
numbered by ascending mean volume so that numbering is stable across runs.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions.dates import month_start
from restock.session import ensure_checkpoint_dir

FEATURES = ["log_volume", "demand_cv", "seasonal_amplitude", "return_rate"]


def item_features(sales: DataFrame) -> DataFrame:
    """Per-item demand features from one pass over the sales lines."""
    lines = sales.where(F.col("item").isNotNull())
    q = F.coalesce(F.col("quantity"), F.lit(0.0))
    monthly = lines.groupBy("item", month_start(F.col("invoice_date")).alias("month")).agg(
        F.sum(q).alias("q"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))), F.lit(0.0)).alias("returned"),
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0.0)).alias("sold"))
    per_item = monthly.groupBy("item").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.sum("q").alias("volume"),
        F.sum("returned").alias("returned"), F.sum("sold").alias("sold"))
    grid = per_item.select("item", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    series = (grid.join(monthly.select("item", "month", "q"), ["item", "month"], "left")
              .withColumn("q", F.coalesce(F.col("q"), F.lit(0.0))))
    moy = series.groupBy("item", F.month("month").alias("moy")).agg(F.sum("q").alias("s"), F.count(F.lit(1)).alias("n"))
    shape = moy.groupBy("item").agg(
        (F.sum("s") / F.sum("n")).alias("mean_q"),
        F.max(F.col("s") / F.col("n")).alias("moy_max"), F.min(F.col("s") / F.col("n")).alias("moy_min"))
    spread = series.join(shape.select("item", "mean_q"), "item").groupBy("item").agg(
        F.sqrt(F.avg((F.col("q") - F.col("mean_q")) ** 2)).alias("std_q"))
    j = per_item.join(shape, "item").join(spread, "item")
    return j.select(
        "item",
        F.log1p(F.greatest(F.col("volume"), F.lit(0.0))).alias("log_volume"),
        F.coalesce(F.when(F.col("mean_q") > 0, F.col("std_q") / F.col("mean_q")), F.lit(0.0)).alias("demand_cv"),
        F.coalesce(F.when(F.col("mean_q") > 0, (F.col("moy_max") - F.col("moy_min")) / F.col("mean_q")),
                   F.lit(0.0)).alias("seasonal_amplitude"),
        F.coalesce(F.try_divide(F.col("returned"), F.col("sold")), F.lit(0.0)).alias("return_rate"),
        "volume")


def item_segmentation(sales: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Segment per item (0 = lowest mean volume) with the features it was assigned on.

    The per-item feature table (one row per item, far smaller than the sales) is
    checkpointed into the shared checkpoint folder, so the scaler, every k-means
    iteration and the returned assignment read it instead of the sales lines.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    feats = item_features(sales).checkpoint()
    if feats.isEmpty():
        return feats.select("item", *FEATURES, "volume", F.lit(0).alias("segment"))
    vec = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(feats)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec)
    scaled = scaler.transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    order = out.groupBy("cluster").agg(F.avg("log_volume").alias("m")).collect()
    # k centres: number segments by ascending mean volume
    ranks = {r.cluster: i for i, r in enumerate(sorted(order, key=lambda r: (r.m, r.cluster)))}
    segment = F.create_map(*[x for c, i in ranks.items() for x in (F.lit(c), F.lit(i))])
    return out.select("item", *FEATURES, "volume", segment[F.col("cluster")].cast("int").alias("segment"))
