"""restock: a Spark-native inventory replenishment engine.

It turns a wholesaler's sales history, landed item-master pages, purchase-order
documents and a printed supplier-quote report into a per-item purchasing plan:
monthly net demand, average monthly sales, months of supply, a reorder quantity,
incoming stock on watch-listed orders and supplier quotes.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

from restock.config import PlanConfig

__all__ = ["PlanConfig"]
