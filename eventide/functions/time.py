"""Event-time and processing-time columns and their text forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}


def epoch_to_timestamp(col: str | Column, unit: str) -> Column:
    """An epoch number in ``unit`` (``s``, ``ms`` or ``us``) as a timestamp instant."""
    c = F.col(col) if isinstance(col, str) else col
    try:
        return _UNITS[unit](c)
    except KeyError:
        raise ValueError(f"unit must be one of {sorted(_UNITS)}, not {unit!r}") from None


def with_event_time(df: DataFrame, col: str, unit: str, name: str = "et") -> DataFrame:
    """Add (or replace) timestamp column ``name`` from epoch column ``col``."""
    return df.withColumn(name, epoch_to_timestamp(col, unit))


def with_disorder(df: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Allow ``delay`` (e.g. ``"3 seconds"``) of event-time disorder on a stream.

    Windows and timers downstream close once the watermark, the largest event
    time seen minus ``delay``, passes them; rows behind it may be dropped.
    """
    return df.withWatermark(time_col, delay)


def with_processing_time(df: DataFrame, name: str = "proc_time") -> DataFrame:
    """Add the time the rows are processed; constant within a query or micro-batch."""
    return df.withColumn(name, F.current_timestamp())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of instant ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_wall_time(ts: Column) -> Column:
    """Instant ``ts`` as a zone-less timestamp holding its UTC wall time, whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def local_wall_time(ts: Column, zone: str) -> Column:
    """Instant ``ts`` as a zone-less timestamp holding its wall time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_time(ts))


def local_text(ts: Column, zone: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """The wall time of instant ``ts`` in ``zone`` formatted with ``pattern``.

    The patterns ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd`` are rendered from
    casts of the zone-less wall time, which never consult the session time
    zone. Other patterns go through ``date_format``, which renders wall times
    that fall in a daylight-saving gap of the session zone an hour later.
    """
    wall = local_wall_time(ts, zone)
    if pattern == "yyyy-MM-dd HH:mm:ss":
        return F.substring(wall.cast("string"), 1, 19)
    if pattern == "yyyy-MM-dd":
        return wall.cast("date").cast("string")
    return F.date_format(wall, pattern)


def time_columns(df: DataFrame, col: str, unit: str, zone: str) -> DataFrame:
    """Add ``event_time`` plus the date-time and date text of it in ``zone``."""
    et = epoch_to_timestamp(col, unit)
    return df.select(
        "*",
        et.alias("event_time"),
        local_text(et, zone).alias("local_text"),
        local_text(et, zone, "yyyy-MM-dd").alias("local_date"),
    )
