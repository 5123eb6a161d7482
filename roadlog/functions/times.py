"""Report times: strict ISO parsing and calendar fields in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms: YYYY-MM-DD, or YYYY-MM-DDTHH:MM:SS with an optional fraction
# of up to six digits and an optional Z or +-HH:MM offset.
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_US_TIME = r"(?U)\A\s*([0-9]{2})/([0-9]{2})/([0-9]{4}) (0[1-9]|1[0-2])(:[0-9]{2}:[0-9]{2}) ([AaPp][Mm])\s*\z"
_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def parse_report_time(c: Column) -> Column:
    """Parse a feed time into a timestamp (an instant), or null.

    Text without a zone is UTC, and an offset is applied, so the result does
    not depend on the session time zone. Impossible dates (``02-30``), the US
    ``MM/DD/YYYY`` form, words and the empty string give null.
    """
    iso = (
        F.when(c.rlike(f"{_DATETIME}{_ZONE}$"), c)
        .when(c.rlike(f"{_DATETIME}$"), F.concat(c, F.lit("Z")))
        .when(c.rlike(_DATE), F.concat(c, F.lit("T00:00:00Z")))
    )
    return iso.try_cast("timestamp")


def parse_us_time(c: Column) -> Column:
    """Parse ``MM/DD/YYYY hh:mm:ss AM`` (or PM, in any case) in UTC, or null.
    White space around the text is passed over; 12:05:00 AM is 00:05."""
    part = lambda i: F.regexp_extract(c, _US_TIME, i)
    hour = part(4).try_cast("int") % 12 + F.when(F.upper(part(6)) == "PM", 12).otherwise(0)
    iso = F.concat(part(3), F.lit("-"), part(1), F.lit("-"), part(2), F.lit("T"), F.lpad(hour.cast("string"), 2, "0"), part(5), F.lit("Z"))
    return F.when(c.rlike(_US_TIME), iso).try_cast("timestamp")


def calendar_year(ts: Column) -> Column:
    """Calendar year of a timestamp in the session zone (UTC for jobs)."""
    return F.year(ts)


def month_label(ts: Column) -> Column:
    """``'9.September'``: month number without a leading zero, a full stop and
    the English month name. Null gives null."""
    return F.date_format(ts, "M.MMMM")


def month_number(ts: Column) -> Column:
    """Month 1 to 12, the sort key for month labels."""
    return F.month(ts)
