"""Time helpers: snapshot stamps, load-day tests and the retention horizon.

Time always comes from the data (cut_off, captured_at) or an explicit `as_of`
argument, never from the wall clock, so reruns give the same answer.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def snapshot_stamp(c) -> Column:
    """A snapshot's cut-off as text to the second: yyyy-MM-dd HH:mm:ss."""
    # As text, a time without zone stays as it is; date functions would first move it
    # into the session's zone, where it may not exist.
    return F.substring(_col(c).cast("string"), 1, 19)


def hour_start(c) -> Column:
    """The full hour that a time lies in, as a time without zone."""
    return F.concat(F.substring(_col(c).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def cut_off_key(c) -> Column:
    """Compact cut-off key, yyyyMMddHHmmss, used to name snapshot partitions."""
    return F.translate(snapshot_stamp(c), "-: ", "")


def loaded_on(c, as_of) -> Column:
    """True when the time falls on the same calendar day as `as_of`."""
    return F.to_date(_col(c)) == F.to_date(_lit_ts(as_of))


def day_bounds(as_of) -> tuple[Column, Column]:
    """Start of the calendar day of `as_of` and of the next, for filters that a scan can use."""
    day = F.substring(_lit_ts(as_of).cast("string"), 1, 10).cast("timestamp_ntz")
    return day, day + F.make_dt_interval(F.lit(1))


def retention_horizon(as_of, days: int = 30) -> Column:
    """`as_of` minus `days` x 24 hours, to the second (not a calendar month)."""
    whole = snapshot_stamp(_lit_ts(as_of)).cast("timestamp_ntz")
    return whole - F.make_dt_interval(F.lit(days))


def time_of_day_seconds(c) -> Column:
    """Seconds since midnight of a timestamp."""
    c = _col(c)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c)).cast("int")


def _lit_ts(v) -> Column:
    if isinstance(v, Column):
        return v
    if hasattr(v, "isoformat"):
        v = v.isoformat(sep=" ")
    return F.lit(str(v)).cast("timestamp_ntz")
