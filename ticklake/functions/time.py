"""Time conversions between timestamps, epoch milliseconds and commit stamps.

All conversions are exact integer arithmetic on microseconds, so milliseconds are floored
(never rounded) and no floating point enters a time value. Text renderings assume the
session time zone is UTC (see ``ticklake.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, floored."""
    return floor_div(F.unix_micros(_col(ts)), 1000)


def ms_part(ts: Column | str) -> Column:
    """Millisecond of the second, 0 to 999: epoch milliseconds modulo 1000."""
    return F.pmod(epoch_millis(ts), F.lit(1000)).cast("int")


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds, floored (negative when out of order)."""
    return floor_div(F.unix_micros(_col(later)) - F.unix_micros(_col(earlier)), 1000)


def timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.fraction`` without trailing zeros when not whole."""
    t = _col(ts)
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(
            F.date_format(t, "yyyy-MM-dd HH:mm:ss"),
            F.when(micros != 0, F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
        )
    )


def iso_millis_text(ms: Column | str) -> Column:
    """Epoch milliseconds as ``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC, fraction left out when zero.

    This is the wire layout of ``event_time`` (six fraction digits, no zone).
    """
    m = _col(ms)
    ts = F.timestamp_millis(m)
    frac_ms = F.pmod(m, F.lit(1000))
    return F.when(m.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(
            F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
            F.when(
                frac_ms != 0,
                F.concat(F.lit("."), F.lpad((frac_ms * 1000).cast("string"), 6, "0")),
            ).otherwise(F.lit("")),
        )
    )


def commit_stamp(ts: Column | str) -> Column:
    """The 17-digit commit stamp ``yyyyMMddHHmmssSSS`` of a timestamp, UTC."""
    return F.date_format(_col(ts), "yyyyMMddHHmmssSSS")


def parse_commit_time(stamp: Column | str) -> Column:
    """Epoch milliseconds of a 17-digit ``yyyyMMddHHmmssSSS`` stamp; NULL when invalid.

    A stamp must be exactly 17 ASCII digits naming a real UTC instant. The digits are cut
    into fields and re-assembled as ISO text, which a strict cast validates (month, day of
    that month, hour, minute, second).
    """
    s = _col(stamp)

    def part(pos: int, length: int) -> Column:
        return F.substring(s, pos, length)

    iso = F.concat(
        part(1, 4), F.lit("-"), part(5, 2), F.lit("-"), part(7, 2), F.lit("T"),
        part(9, 2), F.lit(":"), part(11, 2), F.lit(":"), part(13, 2), F.lit("."),
        part(15, 3), F.lit("Z"),
    )
    parsed = iso.try_cast("timestamp")
    return F.when(s.rlike(r"^[0-9]{17}\z"), F.unix_millis(parsed)).otherwise(
        F.lit(None).cast("bigint")
    )
