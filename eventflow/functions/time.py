"""Time expressions: tumbling window bounds and folder bucket names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.functions.text import as_col


def window_start(t_ms, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window ``[offset + k*size, offset + (k+1)*size)``
    holding epoch-millisecond ``t_ms``."""
    t = as_col(t_ms).cast("long")
    return (F.lit(offset_ms) + F.lit(size_ms) * F.floor((t - F.lit(offset_ms)) / F.lit(size_ms))).cast("long")


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a timestamp (truncating microseconds)."""
    return F.unix_millis(as_col(ts).cast("timestamp"))


def local_time(ts, zone: str) -> Column:
    """The wall-clock time of ``ts`` in ``zone`` (session time zone UTC)."""
    return F.from_utc_timestamp(as_col(ts).cast("timestamp"), zone)


# Duration units accepted by ``duration_ms``, in milliseconds.
_UNIT_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
}


def duration_ms(duration: str) -> int:
    """Milliseconds of a duration written with its unit, e.g. ``"2000
    seconds"``, ``"3 s"`` or ``"100 ms"``.  A bare number is refused, so a
    delay meant in milliseconds cannot be read as seconds or the reverse."""
    parts = str(duration).split()
    if len(parts) != 2 or parts[1].lower() not in _UNIT_MS:
        raise ValueError(f"duration needs a number and a unit, e.g. '3 seconds': {duration!r}")
    return int(round(float(parts[0]) * _UNIT_MS[parts[1].lower()]))
