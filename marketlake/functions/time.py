"""Time expressions: parsing message times, ids, partition labels, intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import INTERVAL_MINUTES

# Accepted spellings of a message time: ISO-8601 with a zone (Z or an offset),
# ISO-8601 without a zone (taken as UTC), and "yyyy-MM-dd HH:mm:ss" (UTC).
ISO_ZONED = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
ISO_LOCAL = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
SPACED = "yyyy-MM-dd HH:mm:ss"


def parse_time(text: Column) -> Column:
    """Timestamp from message text, null when it does not parse.

    The session must run in UTC (see ``marketlake.session.use_utc``) so that
    zone-less spellings mean UTC.
    """
    return F.coalesce(
        F.try_to_timestamp(text, F.lit(ISO_ZONED)),
        F.try_to_timestamp(text, F.lit(ISO_LOCAL)),
        F.try_to_timestamp(text, F.lit(SPACED)),
    )


def event_id(symbol: Column, ts: Column) -> Column:
    """Symbol followed by the UTC time as yyyyMMddHHmmss (one-second resolution)."""
    return F.concat(symbol, F.date_format(ts, "yyyyMMddHHmmss"))


def utc_iso(ts: Column) -> Column:
    """UTC text yyyy-MM-ddTHH:mm:ssZ, with a six-digit fraction only when non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fractional = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return F.when(F.unix_micros(ts) % 1_000_000 == 0, whole).otherwise(fractional)


def from_epoch_millis_text(text: Column) -> Column:
    """Timestamp from epoch milliseconds written as decimal text; null text means 0.

    Text that is not a number, or one out of range, gives null, which callers treat as a failed
    conversion.
    """
    millis = F.coalesce(text, F.lit("0")).try_cast("decimal(38,6)")
    return F.timestamp_micros((millis * 1000).try_cast("long"))


def date_parts(ts: Column) -> dict[str, Column]:
    """Zero-padded UTC year, month and day labels for lake folders."""
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
    }


def year_month(ts: Column) -> Column:
    """yyyyMM label used to partition the tables by month."""
    return F.date_format(ts, "yyyyMM")


def interval_minutes(label: Column, unknown: int | None = None) -> Column:
    """Length in minutes of an interval label; ``unknown`` for other labels."""
    expr = None
    for name, minutes in INTERVAL_MINUTES.items():
        expr = (F.when(label == name, F.lit(minutes)) if expr is None
                else expr.when(label == name, F.lit(minutes)))
    return expr.otherwise(F.lit(unknown))


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def window_start(ts: Column, minutes: Column) -> Column:
    """Start of the epoch-aligned window of ``minutes`` holding ``ts`` (UTC days for 1440)."""
    step = minutes.cast("long") * 60_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def duration_micros(text: Column) -> Column:
    """Microseconds of an ISO-8601 duration of days, hours, minutes and seconds, such as
    ``P1DT2H`` or ``PT1.5H``; null for anything else. A day is 24 hours, only the smallest
    part may have a fraction, and more than 3000 years count as that."""
    number = r"\d+(?:[.,]\d+(?=[DHMS]$))?"
    pattern = rf"^P(?=[\dT])(?:({number})D)?(?:T(?=\d)(?:({number})H)?(?:({number})M)?(?:({number})S)?)?$"
    parts = [F.regexp_replace(F.regexp_extract(text, pattern, i), ",", ".").try_cast("double") for i in range(1, 5)]
    seconds = sum((F.coalesce(x, F.lit(0.0)) * n for x, n in zip(parts, (86400, 3600, 60, 1), strict=True)), F.lit(0.0))
    return F.when(text.rlike(pattern), F.round(F.least(seconds, F.lit(1e11)) * 1e6).cast("long"))
