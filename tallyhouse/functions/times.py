"""UTC time arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Capture groups: date, hour and minute, seconds, time zone. _ISO_DEFAULTS fills in missing groups.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d)(?:([T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)? ?(Z|UTC|[+-]\d\d(?::?\d\d)?)?)?\z"
_ISO_DEFAULTS = (None, "T00:00", ":00", "Z")


def parse_instant(value: str | datetime) -> datetime:
    """Convert an ISO string or datetime to an aware UTC datetime. Naive values are treated as UTC."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def duration_to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(micros: int | None) -> datetime | None:
    """Convert microseconds since the epoch to a UTC datetime."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def period_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the ``interval``-long period containing the timestamp, counted from the epoch."""
    micros = F.unix_micros(timestamp)
    interval_micros = F.lit(duration_to_micros(interval))
    return F.call_function(
        "div", micros - F.pmod(micros, interval_micros), interval_micros
    )


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Floor the timestamp to a multiple of ``interval``, such as the start of its hour."""
    return F.timestamp_micros(
        period_index(timestamp, interval) * duration_to_micros(interval)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def minute_of_day(timestamp: Column | str) -> Column:
    """Return the whole minutes since midnight UTC, from 0 to 1439."""
    return F.pmod(period_index(timestamp, MINUTE), F.lit(DAY // MINUTE))


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the time from ``start`` to ``end`` in ``unit``, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / duration_to_micros(unit)


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("microsecond", epoch, timestamp_ntz))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset. Malformed input fails the job."""
    parts = (
        F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), F.lit("")),
            F.lit(default),
        )
        for group, default in enumerate(_ISO_DEFAULTS, start=1)
    )
    parsed = F.concat(*parts).try_cast("timestamp")
    parse_error = F.raise_error(F.concat(F.lit("malformed timestamp: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))
