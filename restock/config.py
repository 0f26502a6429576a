"""Business constants of the purchasing report, gathered in one place.

The values below are the rules the purchasing sheet has always used; they are
parameters so that a different catalogue or buying policy can change them
without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PlanConfig:
    # Item numbers that belong to the plan, and the prefixes removed from it.
    plan_prefix: str = "23-"
    stock_list_exclude: tuple[str, ...] = ("23-X",)
    plan_exclude: tuple[str, ...] = ("23-X", "23-x", "x")
    # Items sold at full wholesale price even by the bale: number contains one
    # of these texts, or the name contains the name text (case-sensitive).
    full_price_number_texts: tuple[str, ...] = ("PACK P", "PACK S")
    full_price_name_text: str = "Stand"
    # Bale price as a fraction of the wholesale price.
    bale_factor: float = 0.75
    # Months of average demand to reorder.
    cover_months: int = 3
    # First printed line of the quote report that is not preamble is this + 1.
    quote_preamble_rows: int = 11
    # First match of this pattern in the price text is the wholesale price.
    price_pattern: str = r"(0|\d{1,5}[.]?\d{1,5})"
    # The older sales extract prints invoice dates as day/month/year text.
    history_date_regex: str = r"^\d{2}/\d{2}/\d{4}$"


DEFAULT = PlanConfig()
