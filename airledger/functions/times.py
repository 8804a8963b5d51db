"""Times of day and durations as signed seconds, converted to strings only at I/O boundaries."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.numbers import as_column, floor_div, coalesce_zero

HOUR = 3600
DAY = 86400

# H:MM:SS with optional fractional seconds, optionally prefixed by a minus sign or a day count.
_DURATION_PATTERN = (
    r"\A(?:-|[0-9]{1,4} days? )?[0-9]{1,4}:[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?\z"
)


def try_parse_duration(text: Column | str) -> Column:
    """Seconds in a text like ``7:05:00``, ``-01:00:00`` or ``2 days 01:15:00``, else null."""
    text = F.trim(text)
    time_part = F.substring_index(text, " ", -1)
    days = F.when(
        text.contains(" "), F.substring_index(text, " ", 1).cast("long")
    ).otherwise(0)
    hours = F.abs(F.substring_index(time_part, ":", 1).cast("long"))
    mm_ss = F.substring_index(time_part, ":", -2)
    minutes = mm_ss.substr(1, 2).cast("long")
    seconds = mm_ss.substr(4, 2).cast("long")
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    total_seconds = days * DAY + hours * HOUR + minutes * 60 + seconds
    return F.when(text.rlike(_DURATION_PATTERN), sign * total_seconds)


def parse_duration(text: Column | str) -> Column:
    """Parse a duration string into seconds, returning 0 for null or malformed input."""
    return coalesce_zero(try_parse_duration(text))


def format_duration(seconds: Column | str) -> Column:
    """Format as ``HH:MM:SS`` with unbounded, floored hours: ``49:15:00``, ``-1:59:59`` for -1."""
    seconds_in_hour = F.pmod(seconds, F.lit(HOUR))
    return F.concat(
        _zero_pad(floor_div(seconds, HOUR)),
        F.lit(":"),
        _zero_pad(floor_div(seconds_in_hour, 60)),
        F.lit(":"),
        _zero_pad(seconds_in_hour % 60),
    )


def format_clock_time(seconds: Column | str) -> Column:
    """Format seconds as ``HH:MM:SS``, wrapping at 24 hours."""
    return format_duration(time_of_day(seconds))


def format_signed_time(seconds: Column | str) -> Column:
    """Format seconds as ``[-]HH:MM:SS`` (sign and magnitude), matching the SQL TIME format."""
    sign = F.when(as_column(seconds) < 0, "-").otherwise("")
    return F.concat(sign, format_duration(F.abs(seconds)))


def _zero_pad(number: Column) -> Column:
    return F.concat(
        F.when(number.between(0, 9), "0").otherwise(""), number.cast("string")
    )


def offset_seconds(hours: Column | str) -> Column:
    """Convert a UTC offset in hours to the nearest second, or null if it is invalid."""
    return F.round(as_column(hours) * HOUR).try_cast("long")


def shift_time_of_day(seconds: Column | str, offset: Column | str) -> Column:
    """Apply an offset in seconds to a UTC time, returning local time as schedules store it.

    The remainder keeps the sum's sign, so 03:00 UTC at UTC-5 becomes -02:00 and sorts first.
    """
    return (as_column(seconds) + as_column(offset)) % DAY


def time_of_day(seconds: Column | str) -> Column:
    """Return the seconds since midnight, from 0 to 86399."""
    return F.pmod(seconds, F.lit(DAY))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds between two times of day, wrapping at midnight."""
    return time_of_day(as_column(end) - as_column(start))


def epoch_seconds(date: Column | str, seconds: Column | str) -> Column:
    """Return the Unix time ``seconds`` after midnight UTC on ``date``, in any session time zone."""
    return F.unix_date(date).cast("long") * DAY + as_column(seconds)


def calendar_date(moment: Column | str) -> Column:
    """Convert a Unix timestamp in seconds to a date."""
    return F.date_from_unix_date(floor_div(moment, DAY).try_cast("int"))


def created_timestamp(run_time: datetime) -> Column:
    """Return the ``created`` timestamp shared by all rows written in a run."""
    return F.lit(run_time.isoformat()).cast("timestamp_ntz")
