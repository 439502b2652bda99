"""Time column expressions.

Instants are Spark ``timestamp`` values.  Every helper here gives the same
answer whatever the session time zone is, so jobs never depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date with optional time, fraction and UTC offset.  A space is also
# accepted between date and time, as common writers emit it.
ISO_8601_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"
    r"(Z|[+-]\d{2}(:?\d{2})?)?$"
)
_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)$"
_DATE_ONLY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

MICROS_PER_SECOND = 1_000_000
FIVE_MINUTES_US = 300 * MICROS_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_text(text: str | Column) -> Column:
    """True when the text is an ISO-8601 date or date-time."""
    return _col(text).rlike(ISO_8601_PATTERN)


def parse_event_time(text: str | Column, offset: str | Column = "Z") -> Column:
    """ISO-8601 text to the instant it denotes.

    The offset in the text is applied; text without one is read at ``offset``
    (a fixed text such as ``+10:00``, or a column), by default UTC.  Text that
    is not ISO-8601 gives NULL instead of failing the job.
    """
    t = _col(text)
    own = F.lit(offset) if isinstance(offset, str) else offset
    # A date alone ends like an offset, so it is told apart first.
    zoned = (F.when(t.rlike(_DATE_ONLY_PATTERN), F.concat(t, F.lit("T00:00:00"), own))
             .when(t.rlike(_OFFSET_PATTERN), t).otherwise(F.concat(t, own)))
    return F.when(is_iso_text(t), F.try_to_timestamp(zoned))


def utc_wall_clock(ts: str | Column) -> Column:
    """Shift an instant so that the session renders its UTC wall-clock time."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def format_iso_utc(ts: str | Column) -> Column:
    """Instant to ``yyyy-MM-ddTHH:mm:ss+00:00`` text.

    Six fractional digits are added only when the microseconds are not zero,
    as Python's ``isoformat`` writes them.
    """
    wall = utc_wall_clock(ts)
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(
        _col(ts).isNotNull(),
        F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")),
    )


def format_iso_time(ts: str | Column, offset_minutes: int = 0) -> Column:
    """Instant to ISO-8601 text at a fixed UTC offset, e.g.
    ``2026-08-03T10:05:00+10:00`` for ``offset_minutes=600``; UTC gives
    ``+00:00``.  Fractional seconds appear only when not zero."""
    if offset_minutes == 0:
        return format_iso_utc(ts)
    shifted = F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(offset_minutes * 60 * MICROS_PER_SECOND))
    sign = "+" if offset_minutes > 0 else "-"
    hours, minutes = divmod(abs(offset_minutes), 60)
    return F.regexp_replace(format_iso_utc(shifted), r"\+00:00$", f"{sign}{hours:02d}:{minutes:02d}")


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Truncate an instant to a multiple of ``seconds`` since the epoch (UTC)."""
    us = F.unix_micros(_col(ts))
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def local_date(ts: str | Column, offset_minutes: int) -> Column:
    """Calendar date of an instant at a fixed UTC offset (e.g. +600 for +10:00)."""
    shifted = F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(offset_minutes * 60 * MICROS_PER_SECOND))
    return F.to_date(utc_wall_clock(shifted))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def add_minutes(ts: str | Column, minutes: int | Column) -> Column:
    m = F.lit(minutes) if isinstance(minutes, int) else minutes
    return F.timestamp_micros(F.unix_micros(_col(ts)) + m.cast("long") * F.lit(60 * MICROS_PER_SECOND))


def arrival_time(clock: str | None = None) -> Column:
    """Time a row is stored: the current time, or a fixed clock for tests."""
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")
