"""Date arithmetic on `timestamp_ntz` values. Results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    current_date,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    pmod,
    trunc,
    unix_timestamp,
)

_SECONDS_PER_DAY = 86_400


def timestamp(value: date) -> Column:
    """Convert a date or naive datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def epoch_seconds(ts: Column | str) -> Column:
    """Return whole seconds since 1970-01-01. For `timestamp_ntz` this is a division, much cheaper than a cast."""
    return unix_timestamp(ts)


def epoch_days(ts: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return floor(epoch_seconds(ts) / _SECONDS_PER_DAY).cast("int")


def from_epoch_days(epoch_day: Column | str) -> Column:
    """Convert an `epoch_days` value to a timestamp at the start of that day."""
    return date_from_unix_date(epoch_day).cast("timestamp_ntz")


def truncate_to_day(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its day."""
    return from_epoch_days(epoch_days(ts))


def truncate_to_month(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return trunc(date_from_unix_date(epoch_days(ts)), "month").cast("timestamp_ntz")


def time_bucket(ts: Column | str, minutes: int) -> Column:
    """Return the start of the bucket containing `ts`. Buckets are `minutes` long and restart at midnight."""
    seconds = epoch_seconds(ts)
    bucket_start = seconds - pmod(seconds, _SECONDS_PER_DAY) % (60 * minutes)
    return timestamp(date(1970, 1, 1)) + expr("INTERVAL 1 SECOND") * bucket_start


def days_before(as_of: date | None, days: int) -> Column:
    """Return midnight `days` days before `as_of`. If `as_of` is None, use the current date at query time."""
    return date_sub(_as_of_date(as_of), days).cast("timestamp_ntz")


def period_starts(as_of: date | None) -> dict[str, Column]:
    """Return the start timestamps of the year-to-date, one-month and three-month periods ending on `as_of`."""
    end_date = _as_of_date(as_of)
    starts = {
        "ytd": trunc(end_date, "year"),
        "one_month": add_months(end_date, -1),
        "three_month": add_months(end_date, -3),
    }
    return {period: start.cast("timestamp_ntz") for period, start in starts.items()}


def _as_of_date(as_of: date | None) -> Column:
    return current_date() if as_of is None else timestamp(as_of).cast("date")
