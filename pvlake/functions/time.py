"""Time expressions shared by the reports.

Calendar parts are taken in the session time zone.  Every job in
``pvlake.jobs`` runs its session in UTC, the zone the collectors log in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, the fraction dropped."""
    return F.unix_seconds(_col(ts))


def cookie_age(view_time: Column | str = "timeCreate",
               cookie_time: Column | str = "cookieCreate") -> Column:
    """Age of the cookie at the time of the view, in whole seconds.

    Both times are floored to whole seconds before subtracting, so a cookie
    made at 00:00:00.9 and a view at 00:00:01.1 give 1.  Negative when the
    cookie is newer than the view; NULL when either time is NULL.
    """
    return epoch_seconds(view_time) - epoch_seconds(cookie_time)


def view_date(ts: Column | str = "timeCreate") -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def hour_start(ts: Column | str = "timeCreate") -> Column:
    """The timestamp truncated to the start of its clock hour."""
    return F.date_trunc("hour", _col(ts))


def minute_start(ts: Column | str = "timeCreate") -> Column:
    """The timestamp truncated to the start of its clock minute."""
    return F.date_trunc("minute", _col(ts))


def week_monday(ts: Column | str) -> Column:
    """Monday of the week a timestamp falls in, as a date."""
    return F.date_trunc("week", _col(ts)).cast("date")


def date_parts(ts: Column | str = "timeCreate") -> dict[str, Column]:
    """Lake partition values year, month and day of a timestamp."""
    c = _col(ts)
    return {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c)}
