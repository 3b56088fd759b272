"""UTC calendar arithmetic that is independent of the session and system time zones."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    col,
    date_add,
    date_from_unix_date,
    floor,
    from_json,
    lit,
    pmod,
    to_json,
    transform,
    trunc,
    unix_seconds,
    when,
)

Moment = str | date | datetime

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def instant(moment: Moment) -> datetime:
    """Convert a job parameter to a UTC datetime. Dates map to midnight; naive values are treated as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant_or_now(moment: Moment | None) -> datetime:
    """Like :func:`instant`, but return the current time for None."""
    return datetime.now(UTC) if moment is None else instant(moment)


def day(moment: Moment) -> date:
    """Convert a job parameter to a UTC date."""
    return instant(moment).date()


def monday_on_or_before(moment: Moment) -> date:
    """Return the Monday on or before the UTC date of a job parameter."""
    return day(moment) - timedelta(days=day(moment).weekday())


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact floor division."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date, unlike ``to_date``, which uses the session time zone."""
    epoch_days = floor(unix_seconds(timestamp) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def week_start(calendar_date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(calendar_date, "week")


def month_start(calendar_date: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(calendar_date, "month")


def within(column: str, start: Moment, end: Moment) -> Column:
    """Build the filter ``start <= column < end`` in a form that allows predicate pushdown."""
    return (col(column) >= instant(start)) & (col(column) < instant(end))


def dates_between(start: Moment, end: Moment, step_days: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end``, inclusive."""
    num_dates = (day(end) - day(start)).days // step_days + 1
    repeated_start = array_repeat(lit(day(start)), max(num_dates, 0))
    return transform(
        repeated_start,
        lambda start_date, index: date_add(start_date, index * step_days),
    )


def format_instant(
    timestamp: Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss'Z'", zone: str = "UTC"
) -> Column:
    """Format a timestamp in ``zone`` via JSON, since ``date_format`` only supports the session time zone."""
    serialized = to_json(
        array(timestamp), {"timeZone": zone, "timestampFormat": pattern}
    )
    return from_json(serialized, "array<string>")[0]


def parse_instant(text: Column) -> Column:
    """Parse an RFC 3339 timestamp with any fractional seconds and offset. Return null for other input."""
    pattern = _DATE_AND_TIME + r"(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
    return when(text.rlike(pattern), text.try_cast("timestamp"))


def parse_utc_seconds(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``2024-10-01T08:00:00Z``. Return null for other input."""
    return when(text.rlike(_DATE_AND_TIME + r"Z\z"), text.try_cast("timestamp"))
