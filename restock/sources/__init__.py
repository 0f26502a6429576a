"""Readers of the landed inputs: sales extracts, item-master pages, purchase-order
documents, the watch list, the report window and the supplier-quote grid."""
