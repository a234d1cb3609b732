"""Conversions between epoch seconds and UTC calendar values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_add,
    unix_micros,
    when,
)

from skytally.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400

# Spark timestamps support this many seconds before and after 1970. Out-of-range epochs convert to null, so that
# one malformed report cannot fail a job.
_MAX_EPOCH_SECONDS = 9 * 10**12


def period_index(epoch: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains `epoch`, counted from 1970."""
    return floor(as_column(epoch) / period_seconds)


def utc_timestamp(epoch: ColumnOrName) -> Column:
    return timestamp_add("SECOND", _null_if_out_of_range(epoch), _unix_epoch())


def utc_date(epoch: ColumnOrName) -> Column:
    return date_from_unix_date(
        period_index(_null_if_out_of_range(epoch), DAY).cast("int")
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _unix_epoch())


def epoch_second(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` in UTC to epoch seconds, rounding down."""
    return floor((as_column(timestamp) - _unix_epoch()).cast("decimal(20, 6)")).cast(
        "bigint"
    )


def time_of_day(epoch: ColumnOrName) -> Column:
    """Format the UTC time as 24-hour HH:MM:SS. `date_format` would shift times in the session time zone's DST gap."""
    second = pmod(epoch, lit(DAY))
    return format_string(
        "%02d:%02d:%02d",
        period_index(second, HOUR),
        period_index(second % HOUR, MINUTE),
        second % MINUTE,
    )


def _unix_epoch() -> Column:
    return expr("timestamp_ntz'1970-01-01'")


def _null_if_out_of_range(epoch: ColumnOrName) -> Column:
    epoch = as_column(epoch)
    return when(epoch.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), epoch)
