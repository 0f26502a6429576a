"""The report window: one control row with an inclusive start and end instant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame


class ReportWindowError(ValueError):
    pass


def report_window(control: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """Validate the control table and return (start, end) as Python values.

    The table must hold exactly one row with both bounds set and start <= end.
    Returning plain values lets Spark push the bounds into the sales scans.
    """
    rows = control.select("start_date", "end_date").limit(2).collect()
    if len(rows) != 1:
        raise ReportWindowError(f"report window must hold exactly one row, found {len(rows)}")
    start, end = rows[0]
    if start is None or end is None:
        raise ReportWindowError("report window bounds must not be null")
    if start > end:
        raise ReportWindowError(f"report window starts after it ends: {start} > {end}")
    return start, end


def shift_months(ts: dt.datetime, months: int) -> dt.datetime:
    """Move a timestamp by whole calendar months, clamping the day to the month's end."""
    import calendar

    y, m = divmod(ts.month - 1 + months, 12)
    year, month = ts.year + y, m + 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)
