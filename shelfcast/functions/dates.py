"""Date column expressions: parsing the stored sales day and formatting run stamps.

Sales days are stored as text. Only two layouts are accepted, ``yyyy-MM-dd`` and
``yyyy-MM-dd HH:mm:ss`` (24-hour clock, a real calendar date and time); anything else
(slashes, padding, impossible dates) yields NULL rather than a guess.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_DAY_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)

STAMP_FORMAT = "%Y-%m-%d %H:%M:%S"


def as_date(value: str | dt.date) -> dt.date:
    """Accept a ``datetime.date`` or ISO ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def parse_sale_day(text: Column) -> Column:
    """Calendar date of a stored sales day, or NULL when the text has another form.

    One regular expression fixes the layout and the ranges of hour, minute and second;
    the cast of the first ten characters then rejects impossible dates such as
    2024-02-30.
    """
    return F.when(text.rlike(SALE_DAY_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def stored_day_range(text: Column, begin: dt.date, end: dt.date) -> Column:
    """Text-range prefilter for ``begin <= day < end`` on the stored column.

    Every text whose parsed day falls in the range starts with a ``yyyy-MM-dd``
    between the two bounds, so this comparison keeps all of them. Unlike the parsed
    date it is a plain comparison on the stored column, which the Parquet reader can
    use to skip row groups. The exact test still follows on the parsed date.
    """
    return (text >= F.lit(begin.isoformat())) & (text < F.lit(end.isoformat()))


def day_range(day: Column, begin: dt.date, end: dt.date) -> Column:
    """Half-open ``[begin, end)`` test on a date column."""
    return (day >= F.lit(begin)) & (day < F.lit(end))


def day_number(day: Column) -> Column:
    """Days since 1970-01-01, the ordering key of day-range window frames."""
    return F.unix_date(day)


def format_stamp(moment: dt.datetime) -> str:
    """A run stamp as ``yyyy-MM-dd HH:mm:ss``."""
    return moment.strftime(STAMP_FORMAT)
