"""Time column helpers.

All bucketing is done on epoch integers, so results do not depend on the
session time zone: a minute is ``[k * 60 000 ms, (k + 1) * 60 000 ms)`` since
the epoch, in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
MINUTE_US = 60_000_000
SECOND_US = 1_000_000
HOUR_US = 3_600_000_000

# Largest |epoch ms| that still fits a Spark timestamp (microseconds in a long).
_MAX_MS = 9_223_372_036_854_775


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    us = F.unix_micros(_col(ts))
    return F.floor(us / F.lit(1000)).cast("bigint")


def ms_to_ts(ms) -> Column:
    """Epoch milliseconds to a timestamp; null outside the timestamp range."""
    ms = _col(ms)
    return F.when(ms.between(-_MAX_MS, _MAX_MS), F.timestamp_millis(ms))


def floor_ms(ms, unit_ms: int) -> Column:
    """Round down to a whole unit; null if that is below the smallest long."""
    ms = _col(ms)
    return F.try_subtract(ms, F.pmod(ms, F.lit(unit_ms)))


def minute_of_ms(ms) -> Column:
    """Start of the UTC minute holding an epoch-ms value, as a timestamp."""
    return ms_to_ts(floor_ms(ms, MINUTE_MS))


def floor_ts(ts, unit_us: int) -> Column:
    """Truncate a timestamp to a whole unit of microseconds since the epoch."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def minute_of_ts(ts) -> Column:
    return floor_ts(ts, MINUTE_US)


def minute_number_of_ms(ms) -> Column:
    return F.floor(_col(ms) / F.lit(MINUTE_MS)).cast("bigint")


# ISO-8601 date-time as API clients send it: T or one blank between date and
# time, seconds and fraction optional, zone Z, +hh:mm, +hhmm or +hh, zoneless
# means UTC.  Digits below a microsecond are cut off.
ISO_INSTANT_RE = (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?"
                  r"(?:(?<=\.\d{6})\d+)?(?:(Z)|([+-]\d{2})(?::?(\d{2}))?)?$")
_CANONICAL_FMT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_iso_instant(text) -> Column:
    """Parse ISO-8601 date-time text to a timestamp; null when unreadable."""
    text = _col(text)
    ok = text.rlike(ISO_INSTANT_RE)
    date = F.regexp_extract(text, ISO_INSTANT_RE, 1)
    hm = F.regexp_extract(text, ISO_INSTANT_RE, 2)
    sec = F.regexp_extract(text, ISO_INSTANT_RE, 3)
    hours, minutes = (F.regexp_extract(text, ISO_INSTANT_RE, i) for i in (5, 6))
    canonical = F.concat(
        date, F.lit("T"), hm,
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when(hours == "", F.lit("Z")).otherwise(
            F.concat(hours, F.lit(":"), F.when(minutes == "", "00").otherwise(minutes))))
    return F.when(ok, F.try_to_timestamp(canonical, F.lit(_CANONICAL_FMT)))


DAY_US = 86_400_000_000


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, computed from epoch days (no session zone)."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(us / F.lit(DAY_US)).cast("int"))


def utc_date_of_ms(ms) -> Column:
    """UTC date of epoch milliseconds; null outside the timestamp range."""
    ms = _col(ms)
    return F.when(ms.between(-_MAX_MS, _MAX_MS),
                  F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int")))


def day_number(ms) -> Column:
    """Days since the epoch; times outside the timestamp range count as its ends."""
    ms = F.least(F.greatest(_col(ms), F.lit(-_MAX_MS)), F.lit(_MAX_MS))
    return F.floor(ms / F.lit(86_400_000)).cast("int")


def iso_minute_text(ts) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, from epoch arithmetic."""
    us = F.unix_micros(_col(ts))
    day = F.floor(us / F.lit(DAY_US))
    secs = F.floor((us - day * F.lit(DAY_US)) / F.lit(SECOND_US)).cast("int")
    return F.format_string(
        "%sT%02d:%02d:%02dZ", F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(secs / 3600).cast("int"), F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)))
