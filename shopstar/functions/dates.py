"""Date and timestamp parsing with explicit formats, and calendar attributes.

Accepted formats: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd'T'HH:mm:ss`` and
``MM/dd/yyyy``. Parsing is exact: impossible dates such as ``2021-02-30`` fail. It is
built on ``try_make_timestamp_ntz``, so the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID_DATA = "Invalid Data"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

_ISO_LIKE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-5][0-9]:[0-5][0-9])?\z"
_US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# Fixed-date public holidays by month and day (Philippines), the calendar's default.
PHILIPPINE_HOLIDAYS = {
    "01-01": "New Year's Day",
    "04-09": "Araw ng Kagitingan",
    "05-01": "Labor Day",
    "06-12": "Independence Day",
    "08-21": "Ninoy Aquino Day",
    "11-01": "All Saints' Day",
    "11-02": "All Souls' Day",
    "12-25": "Christmas Day",
    "12-30": "Rizal Day",
}


def _make(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    y = year.cast("int")
    return F.when(y >= 1, F.try_make_timestamp_ntz(
        y, month.cast("int"), day.cast("int"), hour.cast("int"), minute.cast("int"),
        second.cast("decimal(8,6)")))


def parse_timestamp(c: Column) -> Column:
    """Parse text in one of the accepted formats to ``timestamp_ntz``; anything else gives null."""
    # Both patterns have their parts at fixed places, so a text is matched once and then cut.
    def part(first: int, length: int = 2) -> Column:
        return F.substring(c, first, length)

    def time_part(first: int) -> Column:
        return F.when(F.length(c) == 10, F.lit("0")).otherwise(part(first))

    iso = _make(part(1, 4), part(6), part(9), time_part(12), time_part(15), time_part(18))
    us = _make(part(7, 4), part(1), part(4), F.lit(0), F.lit(0), F.lit(0))
    return (F.when(c.rlike(_ISO_LIKE), iso)
            .when(c.rlike(_US_DATE), us)
            .otherwise(F.lit(None).cast("timestamp_ntz")))


def iso_timestamp(c: Column, on_error: str = "marker") -> Column:
    """Parse and format as ``yyyy-MM-ddTHH:mm:ss`` (midnight for plain dates).

    ``on_error='marker'`` turns failures, null included, into ``Invalid Data``;
    ``on_error='raise'`` fails the job on a non-null value that does not parse and keeps null as null;
    ``on_error='null'`` gives null.
    """
    ts = parse_timestamp(c)
    text = F.date_format(ts, ISO_FORMAT)
    if on_error == "marker":
        return F.coalesce(text, F.lit(INVALID_DATA))
    if on_error == "raise":
        return (F.when(c.isNull(), F.lit(None).cast("string"))
                .when(ts.isNull(), F.raise_error(F.concat(F.lit("unparsable timestamp: "), c)).cast("string"))
                .otherwise(text))
    if on_error == "null":
        return text
    raise ValueError(f"unknown on_error mode {on_error!r}")


def iso_date(c: Column) -> Column:
    """Parse to a ``date``; failure gives null."""
    return parse_timestamp(c).cast("date")


def marker_to_timestamp(c: Column) -> Column:
    """Cleaned ISO text back to ``timestamp_ntz``; the ``Invalid Data`` marker becomes null."""
    return F.when(c == INVALID_DATA, F.lit(None).cast("timestamp_ntz")).otherwise(parse_timestamp(c))


def holiday_name(d: Column, calendar: dict[str, str] | None = None) -> Column:
    """The name of the fixed-date holiday on day ``d``, or null."""
    calendar = PHILIPPINE_HOLIDAYS if calendar is None else calendar
    lookup = F.create_map(*[F.lit(x) for kv in calendar.items() for x in kv])
    return F.try_element_at(lookup, F.date_format(d, "MM-dd"))


def calendar_attributes(d: Column, calendar: dict[str, str] | None = None) -> dict[str, Column]:
    """Calendar columns of the date dimension for day ``d``."""
    name = holiday_name(d, calendar)
    return {
        "date_year": F.year(d).cast("int"),
        "date_quarter": F.quarter(d).cast("int"),
        "date_month": F.month(d).cast("int"),
        "date_month_name": F.date_format(d, "MMMM"),
        "date_day_in_month": F.dayofmonth(d).cast("int"),
        "date_day_name": F.date_format(d, "EEEE"),
        "date_is_weekend": F.dayofweek(d).isin(1, 7),
        "date_is_holiday": name.isNotNull(),
        "date_holiday_name": name,
    }
