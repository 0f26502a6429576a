"""Purchase-order quantities and open-order analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.dates import iso_date_prefix, month_start

from restock.sources.orders import transaction_lines, watched_documents

PO_QUANTITY_COLUMNS = ["uid", "po_number", "po_label", "row_id", "item", "quantity"]


def po_quantities(current: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Ordered quantity per line of each watch-listed order, labelled as in the report header."""
    return transaction_lines(watched_documents(current, watchlist)).select(*PO_QUANTITY_COLUMNS)


def po_quantity_choices(po_qty: DataFrame, duplicates: str = "fan_out") -> DataFrame:
    """Per (item, order label): the quantities to show, null read as 0.

    `duplicates='fan_out'` keeps the sorted set of distinct quantities (the sheet
    shows one row per choice); `'sum'` adds an item's lines on one order into a
    single quantity.  A set per order and item is bounded by the lines of one order.
    """
    q = F.coalesce(F.col("quantity"), F.lit(0.0))
    g = po_qty.where(F.col("item").isNotNull()).groupBy("item", "po_label")
    if duplicates == "sum":
        return g.agg(F.array(F.sum(q)).alias("qs"))
    if duplicates != "fan_out":
        raise ValueError(f"duplicates must be 'fan_out' or 'sum', not {duplicates!r}")
    return g.agg(F.array_sort(F.collect_set(q)).alias("qs"))


def po_combinations(choices: DataFrame) -> DataFrame:
    """Per item, how many ways there are to choose one quantity from each order, and what to choose from.

    Each order in `orders` has its quantities and a `stride`, the number of combinations of
    the orders after it.  The combinations are numbered from 0, so that `with_combinations`
    can tell from its number alone what each of them holds.  They are numbered in the order
    of their JSON text, so rows that are sorted by it needn't be sorted to be numbered.
    """
    def in_text_order(order, nth):
        # In the text, a quantity is followed by a comma, or by a brace on the last order.
        def text(q):
            return F.when(nth == F.size("orders") - 1, F.to_json(F.struct(q.alias("q")))).otherwise(
                F.to_json(F.struct(q.alias("q"), F.lit(0).alias("next"))))

        by_text = F.array_sort(F.transform(order["qs"], lambda q: F.struct(text(q).alias("text"), q.alias("q"))))
        return F.struct(order["po_label"].alias("po_label"), F.transform(by_text, lambda t: t["q"]).alias("qs"))

    per_item = (choices.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("po_label", "qs"))).alias("orders"))
                .withColumn("orders", F.transform("orders", in_text_order)))
    start = F.struct(F.lit(1).cast("long").alias("n"), F.array().cast(
        "array<struct<po_label:string,qs:array<double>,stride:bigint>>").alias("orders"))
    numbered = F.aggregate(F.reverse("orders"), start, lambda acc, o: F.struct(
        (acc["n"] * F.size(o["qs"])).alias("n"),
        F.array_prepend(acc["orders"], F.struct(o["po_label"], o["qs"], acc["n"].alias("stride"))).alias("orders")))
    return per_item.select("item", numbered.alias("c")).select("item", F.col("c.n").alias("combinations"), "c.orders")


def with_combinations(rows: DataFrame, block: int = 65_536, shares: int | None = None, least: int = 1_000,
                      number: str | None = None) -> DataFrame:
    """One row for each combination of an item's orders, as a map `po_qty` from label to quantity.

    When one order lists an item twice with different quantities, the purchasing sheet shows
    one row per choice.  Rows without orders stay single, with an empty map.  `number` names
    a column for the number of the combination.
    """
    return each_combination(combination_shares(rows, shares, least), block, number)


def combination_shares(rows: DataFrame, shares: int | None = None, least: int = 1_000) -> DataFrame:
    """Shares of each item's combinations, from number `nth` to `last`, dealt out evenly to all tasks.

    There are at most `shares` of an item (one for each task), of at least `least` numbers.
    As each carries all orders of its item, more of them would only fill memory and disk.
    """
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    size = F.greatest(F.lit(least).cast("long"), _div(F.col("last"), F.lit(shares or tasks)) + 1)
    return (rows.withColumn("last", F.coalesce(F.col("combinations"), F.lit(1)) - 1)
            .withColumn("size", size)
            .withColumn("nth", _each(F.lit(0).cast("long"), F.col("last"), F.col("size")))
            .withColumn("last", _end(F.col("size")))
            .repartitionById(tasks, F.pmod(F.hash("item") + _div(F.col("nth"), F.col("size")), F.lit(tasks)).cast("int"))
            .drop("size"))


def each_combination(dealt: DataFrame, block: int = 65_536, number: str | None = None) -> DataFrame:
    """The combinations of `combination_shares`, one row each.

    A share is cut into blocks of blocks, down to single numbers, which are passed on one by
    one.  So memory stays the same however many combinations there are.
    """
    chosen = F.transform("orders", lambda o: F.struct(
        o["po_label"], F.get(o["qs"], (_div(F.col("nth"), o["stride"]) % F.size(o["qs"])).cast("int"))))
    stop = F.col("last")
    for size in (F.lit(n).cast("long") for n in (block ** 3, block ** 2, block, 1)):
        dealt = dealt.withColumn("nth", _each(F.col("nth"), stop, size))
        stop = _end(size)
    if number:
        dealt = dealt.withColumn(number, F.col("nth"))
    return (dealt.withColumn("po_qty", F.coalesce(F.map_from_entries(chosen), F.create_map().cast("map<string,double>")))
            .drop("last", "nth", "combinations", "orders"))


def _each(start: Column, stop: Column, step: Column) -> Column:
    # Without this `transform`, Spark would make all rows of an item before it passes on the first.
    return F.explode(F.transform(F.sequence(start, stop, step), lambda n: n))


def _end(size: Column) -> Column:
    return F.col("nth") + F.least(size - 1, F.col("last") - F.col("nth"))


def _div(a: Column, b: Column) -> Column:
    """Whole-number division, exact for all long values."""
    return F.call_function("div", a, b)


def open_lines(current: DataFrame) -> DataFrame:
    """Transaction lines with an item number on current orders whose status is exactly 'Open'."""
    return (transaction_lines(current.where(F.col("status") == "Open"))
            .where(F.col("item").isNotNull()))


def po_incoming_by_item(current: DataFrame) -> DataFrame:
    """Open quantity on order per item across all current open orders, summed."""
    lines = open_lines(current)
    return lines.groupBy("item").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("open_quantity"),
        F.countDistinct("uid").alias("orders"),
        F.min(iso_date_prefix(F.col("promised_date"))).alias("next_eta"))


def po_eta_calendar(current: DataFrame) -> DataFrame:
    """Open quantity on order per item and expected arrival month (null month kept)."""
    lines = open_lines(current).withColumn("eta_month", month_start(iso_date_prefix(F.col("promised_date"))))
    return lines.groupBy("item", "eta_month").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("quantity"),
        F.count(F.lit(1)).alias("lines"))


def _transaction_units(lines_col):
    tx = F.filter(lines_col, lambda l: l["Type"] == "Transaction")
    return F.aggregate(tx, F.lit(0.0), lambda acc, l: acc + F.coalesce(l["BillQuantity"], F.lit(0.0)))


def shipment_schedule(current: DataFrame) -> DataFrame:
    """Open orders per expected arrival month and container size, with units on order."""
    o = current.where(F.col("status") == "Open").select(
        month_start(iso_date_prefix(F.col("promised_date"))).alias("eta_month"), "shipping_method",
        _transaction_units(F.col("lines")).alias("units"))
    return o.groupBy("eta_month", "shipping_method").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"))


def po_fanout_items(po_qty: DataFrame) -> DataFrame:
    """Items listed more than once on one watch-listed order."""
    q0 = F.coalesce(F.col("quantity"), F.lit(0.0))
    return (po_qty.where(F.col("item").isNotNull()).groupBy("po_number", "item")
            .agg(F.count(F.lit(1)).alias("lines"), F.array_sort(F.collect_set(q0)).alias("quantities"),
                 F.sum(q0).alias("total_quantity"))
            .where(F.col("lines") >= 2)
            .withColumn("fans_out", F.size("quantities") > 1)
            .select("po_number", "item", "lines", "quantities", "fans_out", "total_quantity"))


def po_document_changes(docs: DataFrame) -> DataFrame:
    """What changed between consecutive fetched versions of each order.

    An order has a handful of versions, so the per-order window is small.
    """
    w = Window.partitionBy("uid").orderBy("fetched_at", "doc_id")
    v = docs.select("uid", "number", "doc_id", "fetched_at", "promised_date", "status", "lines",
                    _transaction_units(F.col("lines")).alias("units"))
    prev = [F.lag(c).over(w).alias(f"prev_{c}") for c in ["doc_id", "promised_date", "status", "lines", "units"]]
    p = v.select("*", *prev).where(F.col("prev_doc_id").isNotNull())
    return p.select(
        "uid", "number", F.col("prev_doc_id").alias("from_doc_id"), F.col("doc_id").alias("to_doc_id"),
        (~F.col("promised_date").eqNullSafe(F.col("prev_promised_date"))).alias("eta_changed"),
        F.col("prev_status").alias("status_from"), F.col("status").alias("status_to"),
        (F.col("units") - F.col("prev_units")).alias("quantity_delta"),
        (~F.col("lines").eqNullSafe(F.col("prev_lines"))).alias("lines_changed"))


def order_number_key(c):
    """Order number compared loosely: trimmed, upper case, leading zeros ignored when all digits."""
    t = F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    stripped = F.regexp_replace(t, "^0+", "")
    return F.when(t.rlike("^[0-9]+$"), F.when(stripped == "", "0").otherwise(stripped)).otherwise(t)


def watchlist_unmatched(watchlist: DataFrame, docs: DataFrame) -> DataFrame:
    """Watch-list numbers matching no order document, flagged when only a near match exists."""
    numbers = docs.select(F.col("number").alias("po_number")).distinct()
    loose = numbers.select(order_number_key(F.col("po_number")).alias("k")).distinct().withColumn("near", F.lit(True))
    missing = (watchlist.groupBy("po_number").agg(F.count(F.lit(1)).alias("entries"))
               .join(numbers, "po_number", "left_anti"))
    return (missing.withColumn("k", order_number_key(F.col("po_number"))).join(loose, "k", "left")
            .select("po_number", "entries", F.coalesce(F.col("near"), F.lit(False)).alias("near_match")))
