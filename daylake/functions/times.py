"""Event time column expressions that are independent of the session time zone.

Jobs compare, group and shuffle times as epoch seconds (whole seconds since 1970-01-01 UTC) and
convert them to wall-clock timestamps only for output. ``date_format`` and ``date_trunc`` are
deliberately avoided: they convert through the session time zone and shift times that fall in its
daylight saving time (DST) gap.
"""

from __future__ import annotations

from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Seoul"
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Components of a supported timestamp. The subsequent cast rejects invalid dates and offsets.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}(?:{_TIME_PATTERN}{_OFFSET_PATTERN}?)?(?: UTC)?\z"
)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_DATETIME_LENGTH = len("1970-01-01 00:00:00")


def validate_zone(zone: str) -> str:
    """Return ``zone`` if it is an IANA time zone name, otherwise raise ``ValueError``."""
    try:
        ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError, OSError) as error:
        raise ValueError(
            f"Unknown time zone {zone!r}; use a name like {DEFAULT_ZONE}"
        ) from error
    return zone


def without_utc_suffix(text: Column) -> Column:
    """Strip one trailing `` UTC`` from ``text`` (case-sensitive)."""
    return F.regexp_replace(text, r" UTC\z", "")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a timestamp string to epoch seconds, returning null if it is invalid.

    Accepts a date, optionally followed by a time with optional fractional seconds and an optional
    ``Z`` or ``+HH:mm`` offset. Either form may end in `` UTC``. Fractional seconds are truncated.

    Nearly every job starts with this, so the standard collector format has a fast path that skips
    regex matching and the time zone lookup, halving the cost.
    """
    fast_path = utc_ntz_to_epoch(
        _extract_datetime_prefix(text).try_cast("timestamp_ntz")
    )
    return F.when(_has_standard_format(text), fast_path).otherwise(
        _parse_any_format(text)
    )


def _has_standard_format(text: Column) -> Column:
    """Check whether ``text`` is formatted like ``2024-03-01 12:00:00 UTC``.

    Spark's cast also accepts signs, padding, short fields and time zones. Fixed separator positions
    and a digit at each end of the datetime rule those out, so the cast can validate the rest.
    """
    raw_bytes = text.cast("binary")
    separators = [F.substring(raw_bytes, position, 1) for position in (5, 11, 14, 17)]
    signature = F.concat(*separators, F.substring(raw_bytes, _DATETIME_LENGTH + 1, 5))
    last_digit = F.substring(raw_bytes, _DATETIME_LENGTH, 1)
    return (
        (signature == F.lit(b"- :: UTC"))
        & (text >= "1")
        & last_digit.between(b"0", b"9")
    )


def _extract_datetime_prefix(text: Column) -> Column:
    return F.substring(text.cast("binary"), 1, _DATETIME_LENGTH).cast("string")


def _parse_any_format(text: Column) -> Column:
    """Parse any supported format, defaulting to midnight and UTC to avoid the session time zone."""
    with_time = F.regexp_replace(
        without_utc_suffix(text), rf"^{_DATE_PATTERN}\z", "$0T00:00:00"
    )
    with_zone = F.regexp_replace(with_time, rf"{_TIME_PATTERN}\z", "$0Z")
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.unix_seconds(with_zone.try_cast("timestamp"))
    )


def epoch_to_utc_ntz(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr(_EPOCH) + epoch_seconds.cast("interval second")


def utc_ntz_to_epoch(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch seconds. Inverse of :func:`epoch_to_utc_ntz`."""
    return (timestamp_ntz - F.expr(_EPOCH)).cast("long")


def utc_text(text: Column, epoch_seconds: Column) -> Column:
    """Normalize ``text`` to ``yyyy-MM-dd HH:mm:ss`` in UTC, given its parsed ``epoch_seconds``."""
    is_standard = epoch_seconds.isNotNull() & _has_standard_format(text)
    return F.when(is_standard, _extract_datetime_prefix(text)).otherwise(
        epoch_to_utc_ntz(epoch_seconds).cast("string")
    )


def as_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a ``TIMESTAMP``, interpreting it as UTC."""
    return F.timestamp_seconds(utc_ntz_to_epoch(timestamp_ntz))


def _local_seconds(epoch_seconds: Column, zone: str) -> Column:
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), validate_zone(zone))
    )


def epoch_to_local_ntz(epoch_seconds: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Convert epoch seconds to a local ``TIMESTAMP_NTZ`` in ``zone``, accounting for DST."""
    return epoch_to_utc_ntz(_local_seconds(epoch_seconds, zone))


def local_hour(epoch_seconds: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Convert epoch seconds to a local hour index, counted from 1970-01-01 00:00."""
    return F.floor(_local_seconds(epoch_seconds, zone) / HOUR_SECONDS)


def hour_start(hour_index: Column) -> Column:
    """Return the start of a :func:`local_hour` index as a ``TIMESTAMP_NTZ``."""
    return epoch_to_utc_ntz(hour_index * HOUR_SECONDS)


def local_date(epoch_seconds: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Convert epoch seconds to the local date in ``zone``."""
    return F.date_from_unix_date(
        F.floor(_local_seconds(epoch_seconds, zone) / DAY_SECONDS).cast("int")
    )


def day_partition_key(epoch_seconds: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Return the partition key: the local date formatted as ``yyyy-MM-dd``."""
    return local_date(epoch_seconds, zone).cast("string")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


# DuckDB expressions: parse event_time as a UTC timestamp, and convert column utc to Seoul time.
UTC_TIMESTAMP_SQL = r"""
CASE WHEN event_time NOT LIKE '0000%' AND regexp_full_match(event_time,
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?( UTC)?')
     THEN try_cast(event_time[1:10] AS DATE)
        + coalesce(try_cast(event_time[12:19] AS TIME), TIME '00:00:00')
        - to_minutes(if(event_time[20:] LIKE '%-%', -1, 1) * coalesce(
              60 * try_cast(regexp_extract(event_time[20:], '[+-](\d\d):', 1) AS INT)
              + try_cast(regexp_extract(event_time[20:], ':(\d\d)', 1) AS INT), 0))
END"""
SEOUL_TIMESTAMP_SQL = "timezone('Asia/Seoul', timezone('UTC', utc))"
