"""Time expressions on epoch milliseconds.

All of them are independent of the session time zone: window arithmetic is
integer arithmetic on epoch ms, and instants are rendered in UTC from the
day number and the millisecond of the day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds (floored for sub-ms values)."""
    return F.unix_millis(ts)


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ms``.

    Floors toward minus infinity, so -1 falls in the bucket starting at
    -size_ms.
    """
    return (F.floor(ms / F.lit(size_ms)) * F.lit(size_ms)).cast("bigint")


def iso_instant(ms: Column) -> Column:
    """Epoch ms as an ISO-8601 UTC instant, ``yyyy-MM-ddTHH:mm:ssZ``.

    A ``.SSS`` fraction is added only when the milliseconds are not zero.
    """
    day = F.floor(ms / F.lit(DAY_MS)).cast("int")
    of_day = F.pmod(ms, F.lit(DAY_MS))
    date = F.date_from_unix_date(day).cast("string")
    hh = (of_day / 3_600_000).cast("int")
    mm = ((of_day % 3_600_000) / 60_000).cast("int")
    ss = ((of_day % 60_000) / 1000).cast("int")
    frac = of_day % 1000

    def digits(n: Column, width: int) -> Column:
        return F.lpad(n.cast("string"), width, "0")

    fraction = F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), digits(frac, 3)))
    colon = F.lit(":")
    return F.concat(date, F.lit("T"), digits(hh, 2), colon, digits(mm, 2), colon, digits(ss, 2), fraction, F.lit("Z"))
