"""Publication-time parsing.

``pub_date`` is ISO 8601 text of a date, a time and an offset. It is parsed
with the offset applied and stored as a UTC TIMESTAMP; text that does not
parse becomes NULL. The session time zone must be UTC (see ``session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The usual layouts: basic offsets (+0000, Z) and extended ones (+05:30, Z).
PUB_DATE_FORMATS = [
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XX",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
]

# All layouts of the standard with a time and an offset: year with month and day,
# day of the year, or week and day; hours alone, with minutes, or with seconds, the
# last of them with a fraction; every part with or without its separators.
_ISO_8601 = (
    r"^(\d{4})-?(?:(\d{2})-?(\d{2})|(\d{3})|W(\d{2})-?([1-7]))"
    r"T(\d{2})(?::?(\d{2})(?::?(\d{2}))?)?(?:[.,](\d+))?"
    r"(?:Z|([+-])(\d{2})(?::?(\d{2}))?)$"
)


def _other_layouts(text: Column) -> Column:
    """TIMESTAMP from any layout of the standard, by arithmetic on its numbers."""

    def number(group: int) -> Column:
        return F.regexp_extract(text, _ISO_8601, group).try_cast("int")

    year, hour, minute, second = number(1), number(7), number(8), number(9)
    by_month = F.try_make_timestamp(year, number(2), number(3), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    first = F.try_make_timestamp(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    by_day = F.date_add(first, number(4) - 1)
    by_week = F.date_add(F.trunc(F.date_add(first, 3), "week"), 7 * (number(5) - 1) + number(6) - 1)
    day = F.coalesce(
        by_month, F.when(F.year(by_day) == year, by_day), F.when(F.weekofyear(by_week) == number(5), by_week)
    )
    # A fraction belongs to the smallest unit given.
    unit = F.when(minute.isNull(), 3600).when(second.isNull(), 60).otherwise(1)
    digits = F.rpad(F.substring(F.regexp_extract(text, _ISO_8601, 10), 1, 9), 9, "0").try_cast("long")
    micros = F.floor(F.coalesce(digits, F.lit(0)) * unit / 1000)
    minute, second = F.coalesce(minute, F.lit(0)), F.coalesce(second, F.lit(0))
    away = F.coalesce(number(12), F.lit(0)) * 60 + F.coalesce(number(13), F.lit(0))
    away = F.when(F.regexp_extract(text, _ISO_8601, 11) == "-", -away).otherwise(away)
    midnight = (hour == 24) & (minute + second + micros == 0)
    valid = ((hour < 24) | midnight) & (minute < 60) & (second < 60) & (F.abs(away) <= 18 * 60)
    seconds = F.unix_date(day).cast("long") * 86400 + hour * 3600 + (minute - away) * 60 + second
    return F.when(valid, F.timestamp_micros(seconds * 1_000_000 + micros))


def parse_pub_date(col: Column | str) -> Column:
    """TIMESTAMP from ISO 8601 text with offset; NULL when it does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    usual = [F.try_to_timestamp(c, F.lit(fmt)) for fmt in PUB_DATE_FORMATS]
    return F.coalesce(*usual, F.when(c.rlike(_ISO_8601), _other_layouts(c)))


def month_start(ts: Column | str) -> Column:
    """DATE of the first day of the UTC month of a timestamp.

    Computed from epoch seconds, so it does not depend on the session's
    time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
    return F.trunc(utc_day, "month")


def wall_clock(moment) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime, read as written.

    Delivery and ledger times are stored without a zone, so cut-offs are
    compared as wall-clock values, whatever the session or process zone.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
