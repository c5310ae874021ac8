"""UTC date and time expressions.

All calculations use offsets from the Unix epoch, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    lpad,
    month,
    octet_length,
    pmod,
    substring,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)

_ISO_MINUTE_PREFIX = r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    _ISO_MINUTE_PREFIX + r":[0-5]\d(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_ISO_MINUTE_PATTERN = _ISO_MINUTE_PREFIX + r"\z"


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def add_clamped(moment: datetime, delta: timedelta) -> datetime:
    """Return ``moment + delta``, clamped to years 1 to 9999. Sensors send placeholder dates at these limits."""
    return moment + min(max(delta, MIN_TIMESTAMP - moment), MAX_TIMESTAMP - moment)


def micros(delta: timedelta) -> int:
    """Convert ``delta`` to microseconds."""
    return delta // timedelta(microseconds=1)


def from_epoch_micros(value: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return add_clamped(EPOCH, timedelta(microseconds=value))


def _since_epoch(ts_ntz: Column) -> Column:
    return ts_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def assume_utc(ts_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return timestamp_seconds(_since_epoch(ts_ntz).cast("decimal(18,6)"))


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with an optional ``Z``, ``+HH:MM`` or ``-HH:MM``, defaulting to UTC.

    Return null for any other input, including padded strings and invalid dates.
    """
    ts_ntz = substring(text, 1, 19).try_cast("timestamp_ntz")
    abs_offset = (
        substring(text, 21, 2).try_cast("int") * 3_600
        + substring(text, 24, 2).try_cast("int") * 60
    )
    utc_offset = (
        when(octet_length(text) <= 20, 0)
        .when(text.contains("+"), abs_offset)
        .otherwise(-abs_offset)
    )
    epoch_seconds = _since_epoch(ts_ntz).cast("long") - utc_offset
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp_seconds(epoch_seconds))


def parse_utc_minute(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM`` as UTC. Return null for any other input."""
    return when(
        text.rlike(_ISO_MINUTE_PATTERN), concat(text, lit(":00Z")).try_cast("timestamp")
    )


def iso_text(ts: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``."""
    epoch_seconds = unix_seconds(ts)
    time_parts = (
        hour_of_day(ts),
        pmod(floor(epoch_seconds / 60), 60),
        pmod(epoch_seconds, 60),
    )
    return format_string("%sT%02d:%02d:%02dZ", utc_date(ts).cast("string"), *time_parts)


def epoch_hour(ts: Column | str) -> Column:
    """Return the number of hours since the epoch, rounded down."""
    return floor(unix_seconds(ts) / SECONDS_PER_HOUR)


def epoch_day(ts: Column | str) -> Column:
    """Return the number of UTC days since the epoch, rounded down."""
    return floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int")


def floor_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(epoch_hour(ts) * SECONDS_PER_HOUR)


def floor_day(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of the UTC day."""
    return timestamp_seconds(epoch_day(ts).cast("long") * SECONDS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(epoch_day(ts))


def year_month(ts: Column | str) -> Column:
    """Format the UTC month as ``YYYY-MM``."""
    date = utc_date(ts)
    return concat_ws("-", lpad(year(date), 4, "0"), lpad(month(date), 2, "0"))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(epoch_hour(ts), 24).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """Return the UTC weekday, from 0 (Monday) to 6 (Sunday)."""
    return weekday(utc_date(ts))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours, negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR
