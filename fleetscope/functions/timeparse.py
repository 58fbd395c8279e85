"""Report-time parsing.

Devices send time as epoch seconds, epoch milliseconds, digit strings or UTC date-time text. Everything is turned into
whole UTC epoch seconds first (a plain ``bigint``, cheap to sort and subtract), and from there into local wall-clock
time as ``TIMESTAMP_NTZ``. Every step is a built-in expression and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as ``TIMESTAMP_NTZ``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range a timestamp can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
# A number below this is epoch seconds, otherwise epoch milliseconds.
MILLIS_THRESHOLD = 10**10

DIGITS_RE = r"^[0-9]+$"
DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def _number_to_seconds(n: Column) -> Column:
    return F.when(n < MILLIS_THRESHOLD, n).otherwise(F.floor(n.cast("decimal(20,0)") / 1000).cast("bigint"))


def ntz_to_epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``TIMESTAMP_NTZ`` read as UTC."""
    return F.timestamp_diff("SECOND", epoch_ntz(), ts)


def text_to_epoch_seconds(text: Column) -> Column:
    """Digits are epoch seconds or milliseconds; date-time text is UTC, its fraction cut; anything else is NULL."""
    t = F.trim(text)
    digits = t.try_cast("bigint")
    wall = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8)).try_cast("timestamp_ntz")
    return F.when(t.rlike(DIGITS_RE), _number_to_seconds(digits)).when(
        t.rlike(DATETIME_RE), ntz_to_epoch_seconds(wall)
    )


def raw_time_to_epoch_seconds(col: Column, dtype: DataType) -> Column:
    """Whole UTC epoch seconds from a raw time column of any supported type; NULL when it cannot be read."""
    if isinstance(dtype, _INTEGRAL):
        secs = _number_to_seconds(col.cast("bigint"))
    elif isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        secs = F.when(F.isnan(col.cast("double")), F.lit(None)).otherwise(
            _number_to_seconds(F.floor(col.cast("double")).try_cast("bigint"))
        )
    elif isinstance(dtype, StringType):
        secs = text_to_epoch_seconds(col)
    elif isinstance(dtype, TimestampType):
        secs = F.unix_seconds(col)
    elif isinstance(dtype, TimestampNTZType):
        secs = ntz_to_epoch_seconds(col)
    elif isinstance(dtype, DateType):
        secs = F.unix_date(col).cast("bigint") * 86400
    else:
        raise TypeError(f"unsupported time type {dtype.simpleString()}")
    return F.when(secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), secs).cast("bigint")


def raw_time_text(col: Column, dtype: DataType) -> Column:
    """The raw time as text, numbers in plain decimal digits."""
    if isinstance(dtype, StringType):
        return col
    if isinstance(dtype, _INTEGRAL):
        return col.cast("bigint").cast("string")
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        return F.format_number(col.cast("double"), 0)
    return col.cast("string")


def raw_time_format(col: Column, dtype: DataType) -> Column:
    """Which form a raw time arrives in: null, epoch_seconds, epoch_millis, datetime_text or unparseable."""
    if isinstance(dtype, StringType):
        t = F.trim(col)
        n = t.try_cast("bigint")
        wall = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8)).try_cast("timestamp_ntz")
        return (
            F.when(col.isNull(), "null")
            .when(t.rlike(DIGITS_RE), F.when(n < MILLIS_THRESHOLD, "epoch_seconds").otherwise("epoch_millis"))
            .when(t.rlike(DATETIME_RE) & wall.isNotNull(), "datetime_text")
            .otherwise("unparseable")
        )
    if isinstance(dtype, _INTEGRAL + (DoubleType, FloatType, DecimalType)):
        return (
            F.when(col.isNull(), "null")
            .when(col < MILLIS_THRESHOLD, "epoch_seconds")
            .otherwise("epoch_millis")
        )
    return F.when(col.isNull(), "null").otherwise("timestamp")


def epoch_to_ntz(seconds: Column) -> Column:
    """``TIMESTAMP_NTZ`` holding the wall time ``seconds`` after 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", seconds, epoch_ntz())


def local_seconds(epoch_seconds: Column, offset_seconds: int) -> Column:
    """Epoch seconds shifted to local wall-clock seconds; NULL when the shifted time leaves the representable range."""
    shifted = epoch_seconds + F.lit(offset_seconds)
    return F.when(shifted.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), shifted)


def local_cutoff_seconds(min_date: str) -> int:
    """Local wall-clock epoch seconds of midnight at the start of ``min_date`` (YYYY-MM-DD)."""
    import datetime as _dt

    d = _dt.date.fromisoformat(min_date)
    return (d - _dt.date(1970, 1, 1)).days * 86400
