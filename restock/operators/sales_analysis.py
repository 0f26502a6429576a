"""Analyses over sales lines: customers, salespeople, prices, invoices, returns and
data-quality views of the two extracts.

All of them are grouped aggregations with partial (map-side) aggregation, so a
hot item, customer or invoice costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.dates import month_start

RAW_SALES_COLUMNS = ["invoice_no", "customer", "item", "description", "quantity", "unit_price",
                     "amount", "invoice_date", "salesperson", "posted_at"]
MAP_WORDS = 1 << 20  # of 64 bits each


def _qty0(c: str = "quantity") -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", month_start(F.col("invoice_date")))


def yearly_item_sales(sales: DataFrame) -> DataFrame:
    """Net quantity and line count per item and calendar year, whole history."""
    return (sales.where(F.col("item").isNotNull())
            .groupBy("item", F.year("invoice_date").alias("year"))
            .agg(F.sum(_qty0()).alias("quantity"), F.count(F.lit(1)).alias("lines")))


def customer_monthly_sales(lines: DataFrame) -> DataFrame:
    """Lines, invoices, quantity and value per customer and month (null customer is a group)."""
    return (with_month(lines).groupBy("customer", "month")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("invoice_no").alias("invoices"),
                 F.sum(_qty0()).alias("quantity"), F.sum(_qty0("amount")).alias("amount")))


def salesperson_monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales value, lines and invoices per salesperson and month."""
    return (with_month(lines).groupBy("salesperson", "month")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("invoice_no").alias("invoices"),
                 F.sum(_qty0("amount")).alias("amount")))


def realized_price_by_item_month(lines: DataFrame) -> DataFrame:
    """Quantity-weighted selling price per item and month, with the lowest and highest unit price."""
    sold = lines.where(F.col("unit_price").isNotNull() & (F.col("quantity") > 0))
    return (with_month(sold).groupBy("item", "month")
            .agg(F.sum("quantity").alias("quantity"),
                 (F.sum(F.col("unit_price") * F.col("quantity")) / F.sum("quantity")).alias("avg_price"),
                 F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price")))


def invoice_summary(sales: DataFrame) -> DataFrame:
    """One row per (extract, invoice): lines, quantity, value, first date, customers, items.

    Customers and items are counted apart: counting both at once takes a copy of every line for
    each of them, and so several times the memory in each task.
    """
    keys = ["source", "invoice_no"]
    main = sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_qty0()).alias("quantity"), F.sum(_qty0("amount")).alias("amount"),
        F.min("invoice_date").alias("first_date"), F.countDistinct("item").alias("items"))
    customers = sales.groupBy(*keys).agg(F.countDistinct("customer").alias("customers"))
    # Each invoice has one row on either side; a join would lose invoices without a number.
    return (main.unionByName(customers, allowMissingColumns=True).groupBy(*keys)
            .agg(*[F.max(c).alias(c) for c in ("lines", "quantity", "amount", "first_date", "customers", "items")]))


def returns_rate(sales: DataFrame) -> DataFrame:
    """Share of sold quantity that comes back as returns or credits, per item."""
    q = F.col("quantity")
    return (sales.where(F.col("item").isNotNull()).groupBy("item")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(q < 0).alias("return_lines"),
                 F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0.0)).alias("returned_quantity"),
                 F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0.0)).alias("sold_quantity"))
            .withColumn("return_rate", F.try_divide(F.col("returned_quantity"), F.col("sold_quantity"))))


def unknown_sale_items(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Sold item texts matching no item-master number exactly (the plan drops their sales)."""
    known = entries.select(F.col("number").alias("item")).where(F.col("item").isNotNull()).distinct()
    return (lines.groupBy("item")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(_qty0()).alias("quantity"),
                 F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"))
            .join(known, "item", "left_anti"))


def sales_totals(lines: DataFrame) -> DataFrame:
    """Lines, quantity and amount per item and month, per item, per month, per customer and in all.

    One row per item, month and customer goes into the grouping sets, however many lines it
    has.  Null items and customers are groups of their own; `level` tells them from totals.
    """
    keys = ["item", "month", "customer"]
    each = lines.groupBy("item", month_start(F.col("invoice_date")).alias("month"), "customer").agg(
        F.count("*").alias("lines"), F.sum(_qty0()).alias("quantity"), F.sum(F.coalesce("amount", F.lit(0.0))).alias("amount"))
    levels = {"item_month": ["item", "month"], "item": ["item"], "month": ["month"], "customer": ["customer"], "total": []}
    # Bits of the grouping id stand for the keys that a row is not grouped by, the last key's bit lowest.
    ids = {level: sum(4 >> i for i, key in enumerate(keys) if key not in named) for level, named in levels.items()}
    names = F.create_map(*(F.lit(x) for level, number in ids.items() for x in (number, level)))
    return (each.groupingSets([[F.col(c) for c in named] for named in levels.values()], *keys)
            .agg(F.grouping_id().alias("id"), *(F.sum(c).alias(c) for c in ("lines", "quantity", "amount")))
            .select(names[F.col("id").cast("int")].alias("level"), *keys, "lines", "quantity", "amount"))


def key_form(c: Column) -> Column:
    """Item number compared loosely: surrounding white space removed, upper case."""
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def item_key_variants(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Sales item texts that miss the master only by case or surrounding blanks."""
    numbers = entries.select("number").where(F.col("number").isNotNull()).distinct()
    texts = (sales.where(F.col("item").isNotNull()).groupBy("item").agg(F.count(F.lit(1)).alias("lines"), F.max("item").alias("text"))
             .join(numbers.withColumnRenamed("number", "item"), "item", "left_anti"))
    loose = numbers.select("number", key_form(F.col("number")).alias("k"))
    # The key comes from an aggregate, so that it is made once for each text and not for each line.
    return (texts.withColumn("k", key_form(F.col("text"))).join(loose, "k")
            .groupBy("item", "lines")
            .agg(F.array_sort(F.collect_set("number")).alias("master_numbers"))
            .select("item", "master_numbers", "lines"))


def candidate_groups(df: DataFrame, cols: list[str], keep_hash, **counts) -> DataFrame:
    """Rows of `df` that may belong to a group of identical `cols` values satisfying a test.

    Phase one shuffles only a 64-bit hash of the columns with the requested counts
    (`name=condition` pairs) and marks the hashes that `keep_hash(counts)` accepts in a
    bit map.  Rows with a marked hash are returned for exact grouping on the full columns,
    so hashes that share a bit only add candidates and never change a result.  The bit map
    has a fixed size and goes to every task, so no other line crosses the network.
    """
    hashed = df.withColumn("_h", F.xxhash64(*cols))
    per_hash = hashed.groupBy("_h").agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    word, bit = F.pmod("_h", F.lit(MAP_WORDS)), f"cast(_h div {MAP_WORDS} & 63 as int)"
    marks = (per_hash.where(keep_hash(per_hash)).groupBy(word.alias("_word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits")))
    marked = (word == F.col("_word")) & F.expr(f"shiftright(_bits, {bit}) & 1L = 1L")
    return hashed.join(F.broadcast(marks), marked, "left_semi").drop("_h")


def extract_overlap_lines(sales: DataFrame) -> DataFrame:
    """Lines present in both extracts (counted twice when appended), per invoice month.

    Lines are grouped on every column but the source; each group's overlap is the
    smaller of its copies in the two extracts.  Only lines whose hash occurs in
    both extracts are grouped on their full columns.
    """
    cols = list(RAW_SALES_COLUMNS)
    cand = candidate_groups(sales, cols, lambda g: (g["h"] > 0) & (g["r"] > 0),
                            h=F.col("source") == "history", r=F.col("source") == "recent")
    g = (cand.groupBy(*cols)
         .agg(F.count_if(F.col("source") == "history").alias("h"),
              F.count_if(F.col("source") == "recent").alias("r"))
         .withColumn("overlap", F.least("h", "r"))
         .where(F.col("overlap") > 0))
    return (g.groupBy(month_start(F.col("invoice_date")).alias("month"))
            .agg(F.sum("overlap").alias("overlap_lines"),
                 F.sum(_qty0() * F.col("overlap")).alias("overlap_quantity")))


def duplicate_sales_lines(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Raw lines repeated within one extract, identical in every column, with their copies."""
    h = history.select(F.lit("history").alias("source"), *RAW_SALES_COLUMNS[:7],
                       F.col("invoice_date").alias("history_date"),
                       F.lit(None).cast("timestamp_ntz").alias("recent_date"), "salesperson", "posted_at")
    r = recent.select(F.lit("recent").alias("source"), *RAW_SALES_COLUMNS[:7],
                      F.lit(None).cast("string").alias("history_date"),
                      F.col("invoice_date").alias("recent_date"), "salesperson", "posted_at")
    cols = h.columns
    both = h.unionByName(r)
    cand = candidate_groups(both, cols, lambda g: g["n"] > 1, n=F.lit(True))
    return cand.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def late_posted_lines(sales: DataFrame, grace_days: int = 30) -> DataFrame:
    """Lines posted more than `grace_days` days after their invoice date, per extract and month."""
    delay = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("posted_at")) / F.lit(86400e6)
    late = sales.withColumn("delay_days", delay).where(F.col("delay_days") > grace_days)
    return (late.groupBy("source", month_start(F.col("invoice_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("late_lines"), F.sum(_qty0()).alias("late_quantity"),
                 F.max("delay_days").alias("max_delay_days")))


def top_customers_per_item(lines: DataFrame, k: int = 3, buckets: int = 32) -> DataFrame:
    """The k customers with the largest net quantity of each item; ties at the boundary kept.

    Quantities are summed per (item, customer) first.  Ranking is then exact in two
    stages so that an item with very many customers is never ranked in one task:
    customers are spread over `buckets` by a hash, each (item, bucket) keeps its own
    top k with ties, and only those survivors are ranked per item.  A customer in an
    item's top k is in its bucket's top k, and a customer outside it still has at
    least k larger survivors, so the final ranks equal ranks over all customers.
    """
    per = (lines.where(F.col("customer").isNotNull()).groupBy("item", "customer")
           .agg(F.sum(_qty0()).alias("quantity")))
    bucket = F.pmod(F.xxhash64("customer"), F.lit(buckets))
    local = Window.partitionBy("item", "_bucket").orderBy(F.col("quantity").desc())
    survivors = (per.withColumn("_bucket", bucket).withColumn("_r", F.rank().over(local))
                 .where(F.col("_r") <= k).drop("_bucket", "_r"))
    w = Window.partitionBy("item").orderBy(F.col("quantity").desc())
    return survivors.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def running_rank(df: DataFrame, order: list[Column], value: str, parts: int) -> DataFrame:
    """Global rank and running total of `value` in `order`, without a single-task window.

    Rows are range-partitioned on the order, each partition's count and total are
    summed into offsets (one row per partition, so the offsets table is bounded by
    `parts`), and a window per partition adds the local rank and running total.
    `order` must be a total order.
    """
    ranged = df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id())
    totals = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_v"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_v").over(before), F.lit(0.0)).alias("_v0"))
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn("rank", (F.col("_n0") + F.row_number().over(w)).cast("long"))
            .withColumn("running", F.col("_v0") + F.sum(value).over(w))
            .drop("_pid", "_n0", "_v0"))


def abc_classification(lines: DataFrame, a_share: float = 0.80, b_share: float = 0.95,
                       parts: int | None = None) -> DataFrame:
    """Class items A, B or C by their cumulative share of sales value."""
    rev = (lines.groupBy("item").agg(F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("revenue"))
           .where(F.col("revenue") > 0))
    total = rev.select(F.sum("revenue")).scalar()
    parts = parts or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = running_rank(rev, [F.col("revenue").desc(), F.col("item").asc()], "revenue", parts)
    share = F.col("running") / total
    return ranked.select(
        "item", "revenue", "rank", share.alias("cum_share"),
        F.when((F.col("cum_share") <= a_share) | (F.col("rank") == 1), "A")
        .when(F.col("cum_share") <= b_share, "B").otherwise("C").alias("abc_class"))
