"""Running (per-record) keyed aggregates that stay balanced under key skew.

A running aggregate emits, for every input row, the aggregate of its key's
rows up to and including it in a given order.  The direct form is a window
``partitionBy(keys).orderBy(order)``, which sends every row of a key to one
task.  A feed where one key holds a third of the rows would then run a third
of the data through one core.

This module computes the same values as a two-level (segmented) scan:

1. rows are cut into buckets of the order column (``order div width``), and a
   window partitioned by ``(keys, bucket)`` gives each row the aggregate of
   its bucket's rows up to it;
2. each ``(keys, bucket)`` is summarised once, and a window over those
   summaries (partitioned by key, ordered by bucket) gives every bucket the
   aggregate of all earlier buckets of its key;
3. the two are merged per row.

Only one full shuffle moves the rows (on ``keys, bucket``); the summaries
are partially aggregated before they move, one row per populated
``(key, bucket)``.  Every aggregate used is a monoid (sum, count, min, max,
arg-min/max as ordered structs, first row, peak of the running sum), which
is what lets earlier buckets collapse into one prefix value.  Two costs
remain: struct-valued summaries (arg-min/max, first row) aggregate with a
sort-based partial aggregate, and the peak of a running sum needs its
in-bucket window once more on a narrow copy (key, bucket, order, value)
to summarise a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key whose order values fall in the same span of this width
# are scanned together by one task.  Order columns here are arrival
# positions, so one bucket holds at most this many rows of a key.
DEFAULT_BUCKET_WIDTH = 1 << 22

BUCKET = "__bucket"

# What runs a scan: :func:`running`, or one with the same arguments that keeps its buckets between runs.
Scan = Callable[..., DataFrame]


def _merge_opt(prefix: Column, current: Column, fn) -> Column:
    """Combine prefix and current values where either may be null."""
    return F.when(prefix.isNull(), current).when(current.isNull(), prefix).otherwise(fn(prefix, current))


class RunningAgg:
    """A running aggregate written as a monoid over rows.

    Subclasses say how to aggregate within a running window, how to
    summarise a bucket, how to fold the summaries of earlier buckets, and
    how to merge that prefix with the in-bucket running value.
    """

    name: str
    summary_needs_window = False

    def row_columns(self, order: Sequence[str]) -> dict[str, Column]:
        """Per-row helper columns, added before any window."""
        return {}

    def in_bucket(self, frame) -> list[dict[str, Column]]:
        """Window stages over the in-bucket running frame."""
        raise NotImplementedError

    def summary(self) -> dict[str, Column]:
        """Aggregates of one bucket, over the rows after ``in_bucket``."""
        raise NotImplementedError

    def prefix(self, before) -> list[dict[str, Column]]:
        """Window stages over bucket summaries, using the frame of earlier buckets."""
        raise NotImplementedError

    def result(self) -> Column:
        """The running value for the row, from prefix and in-bucket columns."""
        raise NotImplementedError

    def _c(self, part: str) -> str:
        return f"__{self.name}_{part}"


class _Simple(RunningAgg):
    """Aggregates whose in-bucket, summary and prefix steps use one function."""

    window_fn = None  # aggregate function of a column
    fold_fn = None  # aggregate used to fold bucket summaries
    merge_fn = None  # binary merge of prefix and current

    def __init__(self, name: str, value: Column | str, exclusive: bool = False):
        self.name = name
        self.value = F.col(value) if isinstance(value, str) else value
        self.exclusive = exclusive

    def element(self, order: Sequence[str]) -> Column:
        return self.value

    def row_columns(self, order):
        return {self._c("e"): self.element(order)}

    def in_bucket(self, frame):
        if self.exclusive:
            frame = frame.rowsBetween(Window.unboundedPreceding, -1)
        return [{self._c("run"): type(self).window_fn(F.col(self._c("e"))).over(frame)}]

    def summary(self):
        return {self._c("tot"): type(self).window_fn(F.col(self._c("e")))}

    def prefix(self, before):
        return [{self._c("pre"): type(self).fold_fn(F.col(self._c("tot"))).over(before)}]

    def result(self):
        return _merge_opt(F.col(self._c("pre")), F.col(self._c("run")), type(self).merge_fn)


class RunningSum(_Simple):
    """Sum of ``value`` over the key's rows so far, as a 64-bit number."""

    window_fn = staticmethod(F.sum)
    fold_fn = staticmethod(F.sum)
    merge_fn = staticmethod(lambda a, b: a + b)

    def element(self, order):
        return self.value.cast("bigint")


class RunningCount(_Simple):
    """Number of the key's rows so far."""

    window_fn = staticmethod(F.count)
    fold_fn = staticmethod(F.sum)
    merge_fn = staticmethod(lambda a, b: a + b)

    def __init__(self, name: str, exclusive: bool = False):
        super().__init__(name, F.lit(1), exclusive)

    def result(self):
        return F.coalesce(F.col(self._c("pre")), F.lit(0)) + F.coalesce(F.col(self._c("run")), F.lit(0))


class RunningMin(_Simple):
    """Smallest ``value`` so far (nulls ignored)."""

    window_fn = staticmethod(F.min)
    fold_fn = staticmethod(F.min)
    merge_fn = staticmethod(F.least)


class RunningMax(_Simple):
    """Largest ``value`` so far (nulls ignored); ``exclusive`` stops before the row."""

    window_fn = staticmethod(F.max)
    fold_fn = staticmethod(F.max)
    merge_fn = staticmethod(F.greatest)


class _StructMin(_Simple):
    window_fn = staticmethod(F.min)
    fold_fn = staticmethod(F.min)
    merge_fn = staticmethod(F.least)


class RunningArgMin(_StructMin):
    """The row with the smallest ``value`` so far; the earliest row wins ties.

    The result is a struct ``(value, ..., payload fields)``; read the
    payload with ``result_field``.
    """

    def __init__(self, name: str, value: str, payload: Sequence[str], largest: bool = False):
        super().__init__(name, value)
        self.value_name = value
        self.payload = list(payload)
        self.largest = largest

    def element(self, order):
        # Minimising (-value, order) picks the largest value, earliest first;
        # minimising (value, order) the smallest value, earliest first.
        v = F.col(self.value_name)
        key = -v.cast("bigint") if self.largest else v
        ties = [F.col(o).alias(f"o{i}") for i, o in enumerate(order)]
        record = F.struct(key.alias("k"), *ties, *[F.col(p).alias(p) for p in self.payload], v.alias("v"))
        # A row without a value is no candidate (a null key would sort first).
        return F.when(v.isNotNull(), record)


class RunningFirst(_StructMin):
    """Fields of the key's first row (smallest order), carried to every row."""

    def __init__(self, name: str, payload: Sequence[str]):
        super().__init__(name, F.lit(None))
        self.payload = list(payload)

    def element(self, order):
        ties = [F.col(o).alias(f"o{i}") for i, o in enumerate(order)]
        return F.struct(*ties, *[F.col(p).alias(p) for p in self.payload])


class RunningPeakSum(RunningAgg):
    """Largest running sum reached so far.

    Equals the running sum while values are non-negative; after a negative
    value it keeps the earlier high.  A bucket is summarised by its total T
    and its highest in-bucket running sum M, which fold as
    ``(T1, M1) . (T2, M2) = (T1 + T2, max(M1, T1 + M2))``.
    """

    summary_needs_window = True

    def __init__(self, name: str, value: Column | str):
        self.name = name
        self.value = F.col(value) if isinstance(value, str) else value

    def row_columns(self, order):
        return {self._c("e"): self.value.cast("bigint")}

    def in_bucket(self, frame):
        return [
            {self._c("rs"): F.sum(self._c("e")).over(frame)},
            {self._c("rp"): F.max(self._c("rs")).over(frame)},
        ]

    def summary(self):
        return {self._c("t"): F.sum(self._c("e")), self._c("m"): F.max(self._c("rs"))}

    def prefix(self, before):
        return [
            {self._c("tlt"): F.coalesce(F.sum(self._c("t")).over(before), F.lit(0).cast("bigint"))},
            {self._c("ppk"): F.max(F.col(self._c("tlt")) + F.col(self._c("m"))).over(before)},
        ]

    def result(self):
        here = F.col(self._c("tlt")) + F.col(self._c("rp"))
        return _merge_opt(F.col(self._c("ppk")), here, F.greatest)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | str,
    aggs: Sequence[RunningAgg],
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    copies: bool = False,
) -> DataFrame:
    """Add one column per running aggregate, named after the aggregate.

    ``order`` names the columns that order a key's rows; together they must
    be unique within a key and non-null, and the first must be integral (it
    is bucketed).  ``keys`` may be empty for one running value over the
    whole input, which is still split into buckets.  Rows with a null key
    are not emitted: callers drop or fill null keys first.

    Plan: bucket summaries come from a partial aggregation of the rows
    (map-side combined, so a hot key costs one row per bucket), a small
    window folds them into per-bucket prefixes, and these join the rows on
    ``(keys, bucket)`` as they leave the in-bucket window, whose partitioning
    and order the join reuses.  The rows are shuffled and sorted once, without
    the prefixes, which may be far larger than a row.

    With ``copies``, rows equal in all columns count once.  Copies share key
    and bucket, so they meet in the scan's own shuffle and need no other.
    """
    order = [order] if isinstance(order, str) else list(order)
    keys = list(keys)
    rows = in_buckets(df, keys, order, bucket_width)
    if copies:
        rows = rows.repartition(*keys, BUCKET).distinct()
    rows = with_elements(rows, order, aggs)
    before = prefixes(bucket_totals(rows, keys, order, aggs), keys, aggs)
    return results(scanned(rows, keys, order, aggs).join(before, on=[*keys, BUCKET], how="inner"), df.columns, aggs)


# The steps of the scan.  Callers that keep a scan's buckets between runs use them one by one.


def in_buckets(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket_width: int) -> DataFrame:
    """The rows with their bucket, without those that have a null key or order value."""
    if bucket_width < 1:
        raise ValueError("bucket_width must be positive")
    rows = df.withColumn(BUCKET, F.expr(f"`{order[0]}` div {int(bucket_width)}"))
    # The later join implies non-null keys and buckets.  Stating that once, on
    # the shared input, keeps both branches' plans identical so Spark reuses
    # the input's exchanges instead of computing the input twice.
    for c in [*keys, BUCKET]:
        rows = rows.where(F.col(c).isNotNull())
    return rows


def with_elements(rows: DataFrame, order: Sequence[str], aggs: Sequence[RunningAgg]) -> DataFrame:
    """The rows with the values that each aggregate folds."""
    for agg in aggs:
        rows = rows.withColumns(agg.row_columns(order))
    return rows


def scanned(rows: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Sequence[RunningAgg]) -> DataFrame:
    """The rows with their running values within the bucket."""
    frame = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _apply_stages(rows, aggs, lambda a: a.in_bucket(frame))


def bucket_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Sequence[RunningAgg]) -> DataFrame:
    """One row per key and bucket with what the aggregates carry into later buckets.

    Aggregates whose summary depends on row order (the peak of a running sum)
    get their in-bucket window on a narrow copy.
    """
    windowed = [agg for agg in aggs if agg.summary_needs_window]
    if windowed:
        narrow = set(keys) | {BUCKET} | set(order)
        for agg in aggs:
            narrow |= set(agg.row_columns(order))
        rows = scanned(rows.select(*[c for c in rows.columns if c in narrow]), keys, order, windowed)
    totals = {name: total for agg in aggs for name, total in agg.summary().items()}
    return rows.groupBy(*keys, BUCKET).agg(*[total.alias(name) for name, total in totals.items()])


def prefixes(totals: DataFrame, keys: Sequence[str], aggs: Sequence[RunningAgg]) -> DataFrame:
    """Per key and bucket, the aggregates of all earlier buckets."""
    before = (Window.partitionBy(*keys) if keys else Window).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return _apply_stages(totals, aggs, lambda a: a.prefix(before)).drop(*[name for agg in aggs for name in agg.summary()])


def results(rows: DataFrame, columns: Sequence[str], aggs: Sequence[RunningAgg]) -> DataFrame:
    """The given columns and the running values, from rows that carry in-bucket values and prefixes."""
    return rows.select(*[F.col(c) for c in columns], *[agg.result().alias(agg.name) for agg in aggs])


def with_previous(df: DataFrame, keys: Sequence[str], time: str, seq: str, columns: Sequence[str], name: str = "previous",
                  span_us: int = 86_400_000_000) -> DataFrame:
    """Add the row before each row of its key, by time and then ``seq``, as a struct of both and ``columns``.

    The first row of a key gets null.  One task scans the rows of one key and
    ``span_us`` microseconds, a day by default.
    """
    at = "__at"
    before = RunningMax(name, F.struct(time, seq, *columns), exclusive=True)
    return running(df.withColumn(at, F.unix_micros(time)), keys, [at, seq], [before], bucket_width=span_us).drop(at)


def auto_bucket_width(df: DataFrame, order: str, rows_per_bucket: int = DEFAULT_BUCKET_WIDTH) -> int:
    """A bucket width giving about ``rows_per_bucket`` rows per bucket for this order column.

    The default width assumes dense arrival positions.  For sparse order
    values (gaps, random ids) this helper measures the span and row count
    with one aggregate, which reads only the order column, and scales the
    width so buckets stay well filled.
    """
    stats = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(order).alias("n")).first()
    if not stats or not stats["n"]:
        return rows_per_bucket
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    return max(1, span * rows_per_bucket // int(stats["n"]))


def _apply_stages(df: DataFrame, aggs: Sequence[RunningAgg], stages_of) -> DataFrame:
    """Add the columns of each aggregate's window stages, one stage at a time."""
    per_agg = [stages_of(agg) for agg in aggs]
    for i in range(max((len(s) for s in per_agg), default=0)):
        cols = {}
        for stages in per_agg:
            if i < len(stages):
                cols.update(stages[i])
        df = df.withColumns(cols)
    return df


def result_field(col: str, name: str) -> Column:
    """A payload field of an arg-min, arg-max or first-row result struct."""
    return F.col(col).getField(name)
