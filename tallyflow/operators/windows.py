"""Time windows: tumbling and sliding window starts, nested windows, lateness.

Window starts are computed arithmetically on microseconds since the epoch
(``us - pmod(us, width)``), which aligns windows to the epoch, includes the
start and excludes the end.  A tumbling window is then an ordinary grouping
column, so window counts are plain hash aggregates with map-side combine.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.running import RunningMax, Scan, running

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def duration_us(length: str | int | timedelta) -> int:
    """Microseconds in a duration given as ``"5 milliseconds"``, a timedelta or an int."""
    if isinstance(length, timedelta):
        us = length // timedelta(microseconds=1)
    elif isinstance(length, int):
        us = length
    else:
        m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", length.lower())
        if not m or m.group(2) not in _UNITS_US:
            raise ValueError(f"cannot read duration {length!r}")
        us = int(m.group(1)) * _UNITS_US[m.group(2)]
    if us <= 0:
        raise ValueError("durations must be positive")
    return us


def window_start(ts: Column | str, length: str | int | timedelta) -> Column:
    """Start of the tumbling window of ``length`` that contains ``ts``."""
    width = duration_us(length)
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def sliding_window_starts(ts: Column | str, length: str, every: str) -> Column:
    """Starts of all sliding windows of ``length`` starting every ``every`` that contain ``ts``.

    Use with ``explode``; a row lands in ``length / every`` windows.
    """
    size, slide = duration_us(length), duration_us(every)
    if size % slide:
        raise ValueError("window length must be a whole multiple of the slide")
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    last = us - F.pmod(us, F.lit(slide))
    steps = F.sequence(F.lit(0), F.lit(size // slide - 1))
    return F.transform(steps, lambda k: F.timestamp_micros(last - k * F.lit(slide)))


def sliding_extreme(df: DataFrame, ts: str, length: str, every: str, keys: Sequence[str], value: str, name: str, largest: bool = True) -> DataFrame:
    """The largest (or smallest) ``value`` per sliding window and key, as ``window_start, *keys, name``.

    Rows are first reduced to one per pane, the stretch of ``every`` between
    two window starts; only those go to all windows that contain the pane.
    """
    fn = F.max if largest else F.min
    panes = df.groupBy(window_start(ts, every).alias("__pane"), *keys).agg(fn(value).alias(name))
    windows = panes.select(F.explode(sliding_window_starts("__pane", length, every)).alias("window_start"), *keys, name)
    return windows.groupBy("window_start", *keys).agg(fn(name).alias(name))


def tumbling_counts(
    df: DataFrame, ts: str, length: str | int | timedelta, keys: Sequence[str], name: str = "count"
) -> DataFrame:
    """Rows per tumbling window and key, as ``window_start, *keys, name``."""
    return (
        df.withColumn("window_start", window_start(ts, length))
        .groupBy("window_start", *keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def outer_window_extreme(
    inner: DataFrame,
    inner_start: str,
    outer_length: str | int | timedelta,
    keys: Sequence[str],
    value: str,
    largest: bool,
    name: str,
) -> DataFrame:
    """Per outer tumbling window and key, the largest or smallest ``value`` of the inner windows."""
    fn = F.max if largest else F.min
    return (
        inner.withColumn("outer_start", window_start(inner_start, outer_length))
        .groupBy("outer_start", *keys)
        .agg(fn(value).alias(name))
    )


def split_late(
    df: DataFrame, order: str, ts: str, lateness: str | int | timedelta, bucket_width: int | None = None, scan: Scan = running
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (on time, late) by an arrival-order watermark.

    A row is late when its ``ts`` is more than ``lateness`` before the
    largest ``ts`` among all rows earlier in ``order``.  That high-water
    mark is a running maximum over the whole feed, computed with the
    bucketed scan of :mod:`tallyflow.operators.running`, so no single task
    sees the whole feed.  Rows with a null ``ts`` are in neither output.
    """
    allowed = duration_us(lateness)
    kwargs = {} if bucket_width is None else {"bucket_width": bucket_width}
    marked = scan(df, [], order, [RunningMax("__high", F.unix_micros(F.col(ts)), exclusive=True)], **kwargs)
    is_late = F.unix_micros(F.col(ts)) < F.col("__high") - F.lit(allowed)
    timed = marked.where(F.col(ts).isNotNull())
    on_time = timed.where(~F.coalesce(is_late, F.lit(False))).drop("__high")
    late = timed.where(F.coalesce(is_late, F.lit(False))).drop("__high")
    return on_time, late
