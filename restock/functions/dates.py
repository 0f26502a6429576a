"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from restock.config import DEFAULT


def parse_day_month_year(text: Column, regex: str = DEFAULT.history_date_regex) -> Column:
    """Parse strict `dd/mm/yyyy` text into a timestamp at midnight.

    Anything else (blank, other layouts, impossible days such as 31/02) gives null.
    """
    ts = F.try_make_timestamp_ntz(
        F.substring(text, 7, 4).cast("int"), F.substring(text, 4, 2).cast("int"),
        F.substring(text, 1, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return F.when(text.rlike(regex), ts)


def day_month_year_in_months(text: Column, start, end) -> Column:
    """Cheap necessary test that dd/mm/yyyy text can fall in [start, end]: its mm/yyyy part is
    one of the window's months.  Lets a window query skip parsing most out-of-window rows."""
    months, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append(f"{m:02d}/{y:04d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return F.substring(text, 4, 7).isin(months)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def month_label(ts: Column) -> Column:
    """Short month label such as `Mar-2021`."""
    return F.date_format(ts, "MMM-yyyy")


def iso_date_prefix(text: Column) -> Column:
    """The date named by the first ten characters when they read yyyy-mm-dd, else null."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def date_stamp(d: Column) -> Column:
    """Day-month-year stamp used in file names and titles: 10 January 2027 -> 10012027."""
    return F.date_format(d, "ddMMyyyy")
