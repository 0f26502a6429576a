"""Declared schemas of every input table.

Inputs are always read with these schemas, never inferred, so a drifting file
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

STRING = T.StringType()
DOUBLE = T.DoubleType()
TS = T.TimestampNTZType()


def _fields(*pairs, nullable=True):
    return [T.StructField(n, t, nullable) for n, t in pairs]


_SALES_COMMON = [
    ("invoice_no", STRING),
    ("customer", STRING),
    ("item", STRING),
    ("description", STRING),
    ("quantity", DOUBLE),
    ("unit_price", DOUBLE),
    ("amount", DOUBLE),
]

# Older extract: the invoice date is day/month/year text.
INVOICE_HISTORY = T.StructType(
    _fields(*_SALES_COMMON, ("invoice_date", STRING), ("salesperson", STRING), ("posted_at", TS))
)

# Recent extract: the invoice date is already a timestamp.
INVOICE_RECENT = T.StructType(
    _fields(*_SALES_COMMON, ("invoice_date", TS), ("salesperson", STRING), ("posted_at", TS))
)

VALUE_STRUCT = T.StructType([T.StructField("Value", STRING, True)])

ITEM_ENTRY = T.StructType(
    _fields(
        ("UID", STRING),
        ("Number", STRING),
        ("Name", STRING),
        ("IsActive", T.BooleanType()),
        ("QuantityOnHand", DOUBLE),
        ("QuantityCommitted", DOUBLE),
        ("QuantityOnOrder", DOUBLE),
        ("QuantityAvailable", DOUBLE),
        ("CustomField1", VALUE_STRUCT),
        ("CustomField2", VALUE_STRUCT),
        ("CustomField3", VALUE_STRUCT),
        ("CustomList2", VALUE_STRUCT),
    )
)

ITEM_PAGES = T.StructType(
    _fields(
        ("page_id", STRING),
        ("fetched_at", TS),
        ("sort_order", STRING),
        ("page_no", T.IntegerType()),
        ("item_count", T.IntegerType()),
        ("items", T.ArrayType(ITEM_ENTRY, True)),
    )
)

PO_LINE = T.StructType(
    _fields(
        ("RowID", T.LongType()),
        ("Type", STRING),
        ("Description", STRING),
        ("BillQuantity", DOUBLE),
        ("Item", T.StructType(_fields(("Number", STRING), ("UID", STRING)))),
    )
)

PO_DOCUMENTS = T.StructType(
    _fields(
        ("doc_id", T.LongType()),
        ("fetched_at", TS),
        ("uid", STRING),
        ("number", STRING),
        ("comment", STRING),
        ("promised_date", STRING),
        ("journal_memo", STRING),
        ("shipping_method", STRING),
        ("status", STRING),
        ("lines", T.ArrayType(PO_LINE, True)),
    )
)

# An order as the accounting service answers it.
PO_RESPONSE = T.StructType(
    _fields(*[(n, STRING) for n in ("UID", "Number", "Comment", "PromisedDate", "JournalMemo", "ShippingMethod", "Status")],
            ("Lines", T.ArrayType(PO_LINE, True)))
)

PO_WATCHLIST = T.StructType(_fields(("po_number", STRING), ("note", STRING)))

REPORT_WINDOW = T.StructType(_fields(("start_date", TS), ("end_date", TS)))

QUOTE_GRID = T.StructType(
    _fields(("report_id", STRING), ("row_no", T.LongType()), *[(f"c{i}", STRING) for i in range(11)])
)

# File copies as they land: `location` is "main", or "fallback" for the second place to look.
LANDED_FILES = T.StructType(
    _fields(("file_id", T.LongType()), ("kind", STRING), ("name", STRING), ("location", STRING), ("fetched_at", TS),
            ("content", T.BinaryType()))
)

TABLES = {
    "invoice_history": INVOICE_HISTORY,
    "invoice_recent": INVOICE_RECENT,
    "item_pages": ITEM_PAGES,
    "po_documents": PO_DOCUMENTS,
    "po_watchlist": PO_WATCHLIST,
    "report_window": REPORT_WINDOW,
    "quote_grid": QUOTE_GRID,
}
