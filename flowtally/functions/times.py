"""ISO-8601 parsing and formatting that does not depend on the session's time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_INSTANT = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\d(\.\d+)?(Z|[+-]{_HOUR_MINUTE})?\z"
_MICROS_PER_MINUTE = 60_000_000


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]`` to a timestamp; null if malformed.

    The time zone defaults to UTC. Invalid dates such as 31 February return null.
    """
    sign = F.substring(text, -6, 1)
    has_offset = sign.isin("+", "-")
    offset_hours, offset_minutes = (
        F.substring(text, pos, 2).try_cast("long") for pos in (-5, -2)
    )
    total_minutes = offset_hours * 60 + offset_minutes
    offset = (
        F.when(sign == "+", total_minutes)
        .when(sign == "-", -total_minutes)
        .otherwise(0)
    )
    zone_length = F.when(has_offset, 6).when(text.endswith("Z"), 1).otherwise(0)
    local_as_utc = F.concat(F.left(text, F.length(text) - zone_length), F.lit("Z"))
    micros = (
        F.unix_micros(local_as_utc.try_cast(TimestampType()))
        - offset * _MICROS_PER_MINUTE
    )
    return F.when(text.rlike(_ISO_INSTANT), F.timestamp_micros(micros))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS[.fraction]`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC."""
    return F.concat(F.translate(format_utc_timestamp(timestamp), " ", "T"), F.lit("Z"))


def current_time_literal() -> Column:
    """Return the current time as an ISO-8601 literal that is stable across plan evaluations."""
    return F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
