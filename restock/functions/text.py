"""Text column expressions: prices, labels and flags of the purchasing report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from restock.config import DEFAULT


def first_match_number(text: Column, pattern: str = DEFAULT.price_pattern) -> Column:
    """First match of `pattern` (group 1) in `text` as a double; null when none."""
    m = F.regexp_extract(text, pattern, 1)
    return F.when(text.isNotNull() & (m != ""), m.cast("double"))


def currency_text(amount: Column) -> Column:
    """'$' followed by the shortest decimal text of the number: 12.5 -> '$12.5', 0 -> '$0.0'."""
    return F.concat(F.lit("$"), amount.cast("double").cast("string"))


def text_or_none(c: Column) -> Column:
    """Text of a value, with a missing value printed as 'None'."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def po_label(number: Column, comment: Column, eta: Column, etd: Column, ship: Column) -> Column:
    """Header of a purchase-order column; missing parts print as 'None'."""
    return F.concat(
        text_or_none(number), F.lit("\n Ordr Dt:"), text_or_none(comment),
        F.lit("\n ETA:"), text_or_none(eta), F.lit("\n ETD:"), text_or_none(etd),
        F.lit("\n Cont. Size:"), text_or_none(ship))


def quote_label(inv_no: Column, comments: Column, eta: Column, memo: Column, ship: Column) -> Column:
    """Header of a supplier-quote column; null as soon as any part is missing."""
    return F.concat(
        inv_no, F.lit("\n Ordr Dt:"), comments, F.lit("\n ETA:"), eta,
        F.lit("\n ETD:"), memo, F.lit("\n Cont. Size"), ship)


def has_ascii_letters(c: Column) -> Column:
    """True when the text holds at least one ASCII letter."""
    return c.rlike("[a-zA-Z]")


def starts_with_any(c: Column, prefixes) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def sold_at_full_price(number: Column, name: Column, cfg=DEFAULT) -> Column:
    """Items whose bale price is the full wholesale price (packs and stands)."""
    cond = F.lit(False)
    for t in cfg.full_price_number_texts:
        cond = cond | F.coalesce(number.contains(t), F.lit(False))
    return cond | F.coalesce(name.contains(cfg.full_price_name_text), F.lit(False))


def plain_number(text: Column) -> Column:
    """Text that is a plain decimal number (optional sign, digits, optional fraction) as a double."""
    return F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), text.cast("double"))
