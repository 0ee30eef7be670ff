"""Time helpers that do not depend on the session time zone.

Days, hours and batch stamps are defined in UTC. Spark's ``to_date``,
``date_trunc`` and ``date_format`` follow ``spark.sql.session.timeZone``, so
these helpers work on epoch micro- and milliseconds instead and give the same
answer on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Length of one stream-scoring micro-batch, in milliseconds (two minutes).
BATCH_MS = 120_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to the whole UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def batch_end_ms(ts: Column | str, interval_ms: int = BATCH_MS) -> Column:
    """End of the ``interval_ms`` arrival window holding ``ts``, in epoch ms.

    ``floor(ms / interval) * interval + interval``: a time exactly on a
    boundary belongs to the window that starts there.
    """
    ms = F.unix_millis(_col(ts))
    return ms - F.pmod(ms, F.lit(interval_ms)) + F.lit(interval_ms)


def batch_end(ts: Column | str, interval_ms: int = BATCH_MS) -> Column:
    """End of the arrival window holding ``ts``, as a timestamp."""
    return F.timestamp_millis(batch_end_ms(ts, interval_ms))


def batch_stamp(ms: Column) -> Column:
    """Batch time written as ``'<epoch ms> ms'``, the prediction log's format."""
    return F.concat(ms.cast("string"), F.lit(" ms"))


def utc_wall_time(ts: Column | str) -> Column:
    """The UTC wall-clock reading of a timestamp, as ``timestamp_ntz``."""
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    rest = micros - day * F.lit(MICROS_PER_DAY)
    midnight = F.date_from_unix_date(day.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(secs=(rest / F.lit(1_000_000)).cast("decimal(18,6)"))


def readable_utc(ts: Column | str) -> Column:
    """``'yyyy-MM-dd HH:mm:ss'`` in UTC, 24-hour clock, zero padded."""
    return F.date_format(utc_wall_time(ts), "yyyy-MM-dd HH:mm:ss")
