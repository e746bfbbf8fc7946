"""Edit timestamp helpers. All functions use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    trim,
    unix_millis,
    when,
    year,
)

# Only the yyyy-MM-ddTHH:mm:ssZ format is accepted. The cast then rejects invalid calendar dates.
ISO_INSTANT = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
MILLIS_PER_DAY = 86_400_000


def parse_edit_time(raw: Column | str) -> Column:
    """Parse a timestamp string, ignoring surrounding spaces. Return null if it is invalid."""
    trimmed = trim(raw)
    return when(trimmed.rlike(ISO_INSTANT), trimmed.try_cast("timestamp"))


def epoch_millis(timestamp: Column | str) -> Column:
    """Return milliseconds since the Unix epoch, or 0 for a null timestamp."""
    return coalesce(unix_millis(timestamp), lit(0))


def millis_to_date(millis: Column) -> Column:
    return date_from_unix_date(floor(millis / MILLIS_PER_DAY).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    return millis_to_date(unix_millis(timestamp))


def utc_year(timestamp: Column | str) -> Column:
    return year(utc_date(timestamp))
