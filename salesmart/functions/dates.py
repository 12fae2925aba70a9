"""Calendar expressions for date and `timestamp_ntz` columns.

`date_format` and `date_trunc` convert timestamps through the session time zone, which shifts times
that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_col: Column | str) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return (
        F.year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def quarter_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar quarter."""
    return F.year(date_col) * 4 + F.quarter(date_col)


def hour_start(ts: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def timestamp_literal(text: str | None) -> Column:
    """Build a timestamp literal from a string, so collected values avoid time zone conversion."""
    return F.lit(text).cast("timestamp_ntz")


def reverse_time_key(ts: Column) -> Column:
    """Return a key that sorts timestamps in reverse, so `max` of a struct picks the earliest."""
    return timestamp_literal("1970-01-01") - ts


def run_id(prefix: str, ts: Column) -> Column:
    """Build a run id in the format `<prefix>-yyyyMMddHHmmss`."""
    ts_string = F.substring(ts.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))
    return F.concat(F.lit(f"{prefix}-"), F.translate(ts_string, "-: ", ""))
