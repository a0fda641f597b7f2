"""Date and time expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(instant, HOUR_SECONDS) * HOUR_SECONDS)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY_SECONDS).cast("int"))


def parse_instant(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp with a time zone; other formats and invalid values return null."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))
