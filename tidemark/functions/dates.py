"""Column builders for capture stamps and day arithmetic.

All times are built as timestamp_ntz from their digit fields with
``try_make_timestamp_ntz``: impossible calendar values give NULL and nothing
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stamp layouts: a pattern that must match at the start, and the (start,
# length) of the year, month, day[, hour, minute, second] digit fields.
_DIGITS14 = (r"^[0-9]{14}", ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2)))
_ISO_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}",
             ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)))
_ISO_DATE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", ((1, 4), (6, 2), (9, 2)))
_DIGITS8 = (r"^[0-9]{8}$", ((1, 4), (5, 2), (7, 2)))

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stamp(t: Column, layout: tuple) -> Column:
    """Timestamp of ``t`` in ``layout``; NULL when it does not match or names
    an impossible calendar value.  Fields are read by position once the
    pattern has matched, so each row runs one regular expression."""
    return F.when(t.rlike(layout[0]), _stamp_fields(t, layout))


def capture_time(ts: Column | str, date_only: bool = True) -> Column:
    """Timestamp of a capture stamp.

    14 leading digits read as yyyyMMddHHmmss; else ISO ``yyyy-MM-dd[T ]HH:mm:ss``;
    else (when ``date_only``) a leading ``yyyy-MM-dd`` at midnight; else NULL.
    """
    t = F.trim(_c(ts))
    layouts = [_DIGITS14, _ISO_TIME] + ([_ISO_DATE] if date_only else [])
    expr = None
    for layout in layouts:
        cond, value = t.rlike(layout[0]), _stamp_fields(t, layout)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _stamp_fields(t: Column, layout: tuple) -> Column:
    fields = [F.substring(t, p, n).try_cast("int") for p, n in layout[1]]
    fields += [F.lit(0)] * (6 - len(fields))
    return F.try_make_timestamp_ntz(*fields)


def capture_date_of(ts: Column | str, t: Column) -> Column:
    """``capture_date(ts)`` given ``t = capture_time(ts, date_only=False)``.

    The full stamp is parsed once: a stamp of the 14-digit or ISO time layout
    gives the date of ``t`` (NULL when ``t`` is); only other stamps are read
    as a bare leading yyyy-MM-dd.
    """
    x = F.trim(_c(ts))
    timed = x.rlike(_DIGITS14[0]) | x.rlike(_ISO_TIME[0])
    return F.when(timed, t.cast("date")).otherwise(_stamp(x, _ISO_DATE).cast("date"))


def capture_date(ts: Column | str) -> Column:
    """Date of a capture stamp: 14 leading digits or a leading yyyy-MM-dd."""
    return capture_time(ts, date_only=True).cast("date")


def strict_capture_stamp(ts: Column | str) -> tuple[Column, Column]:
    """Date and timestamp of a stamp that is digits throughout (14 or more), or starts yyyy-MM-dd.

    A date with an impossible time after it still gives the date; without a
    time it gives midnight.
    """
    t = F.trim(_c(ts))
    digits, time = t.rlike("^[0-9]{14,}$"), t.rlike(_ISO_TIME[0])
    stamp, day = _stamp_fields(t, _DIGITS14), _stamp(t, _ISO_DATE)
    return (F.when(digits, stamp).otherwise(day).cast("date"),
            F.when(digits, stamp).when(time, _stamp_fields(t, _ISO_TIME)).otherwise(day))


def iso_date_prefix(text: Column | str) -> Column:
    """Date of the first 10 characters when they are a valid yyyy-MM-dd."""
    t = F.substring(_c(text), 1, 10)
    return _stamp(t, _ISO_DATE).cast("date")


def ts14_date(ts: Column | str) -> Column:
    """Date of the first 8 characters of a 14-digit stamp as yyyyMMdd."""
    return _stamp(F.substring(_c(ts), 1, 8), _DIGITS8).cast("date")


def text_timestamp(ts: Column | str) -> Column:
    """ISO text with 'T' or blank separator as a timestamp."""
    return _stamp(F.trim(_c(ts)), _ISO_TIME)


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(_MICROS_PER_DAY)).cast("bigint")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a UTC wall-clock timestamp."""
    return F.floor(micros_between(F.expr(_EPOCH), _c(ts)) / F.lit(1_000_000)).cast("bigint")


def season(month: Column) -> Column:
    """Southern-hemisphere season of a month number."""
    return (F.when(month.isin(12, 1, 2), F.lit("Summer"))
            .when(month.isin(3, 4, 5), F.lit("Autumn"))
            .when(month.isin(6, 7, 8), F.lit("Winter"))
            .when(month.isNotNull(), F.lit("Spring")))
