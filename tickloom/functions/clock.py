"""Timestamp expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_MINUTE = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_DATE_TIME = rf"{_ISO_MINUTE}:\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned interval of length ``seconds``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def shift_time(ts: Column | str, seconds: Column | int) -> Column:
    """Shift ``ts`` by a whole number of seconds."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def clock_label(ts: Column | str) -> Column:
    """Format the time of day as ``HH:mm:ss`` for chart axes."""
    midnight = F.lit("1970-01-01").cast("timestamp_ntz")
    time_of_day = F.timestamp_add(
        "SECOND", F.pmod(F.unix_seconds(ts), F.lit(DAY)), midnight
    )
    return F.substring_index(time_of_day.cast("string"), " ", -1)


def iso_text(ts: Column | str) -> Column:
    """Format ``ts`` as an ISO-8601 string with microseconds and no time zone suffix."""
    fraction = F.lpad(
        F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
    )
    return F.concat(
        utc_date(ts).cast("string"), F.lit("T"), clock_label(ts), F.lit("."), fraction
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no time zone. Return null if malformed.

    Seconds are optional. A plain cast would also accept a bare year or time of day and fill in
    the missing fields.
    """
    with_seconds = F.regexp_replace(text, _ISO_MINUTE, "$0:00")
    with_time_zone = (
        F.when(text.rlike(rf"{_ISO_DATE_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_ISO_DATE_TIME}{_ISO_ZONE}\z"), text)
        .when(text.rlike(rf"{_ISO_MINUTE}\z"), F.concat(with_seconds, F.lit("Z")))
        .when(text.rlike(rf"{_ISO_MINUTE}{_ISO_ZONE}\z"), with_seconds)
    )
    return with_time_zone.try_cast("timestamp_ltz")


def timestamp_literal(micros: int | None) -> Column:
    """Create a timestamp literal from microseconds since the epoch."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
