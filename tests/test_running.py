"""The bucketed running aggregates against a brute-force window, on made-up keyed rows.

One key holds most rows (a hot key), values include negatives and nulls,
and several bucket widths force the prefix logic across many buckets.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyflow.operators.blocks import block_sums, sliding_sums
from tallyflow.operators.distinct import running_distinct
from tallyflow.operators.running import (
    RunningArgMin,
    RunningCount,
    RunningFirst,
    RunningMax,
    RunningMin,
    RunningPeakSum,
    RunningSum,
    running,
)


@pytest.fixture(scope="module")
def keyed(spark):
    rnd = random.Random(7)
    rows = []
    seq = 1000
    for _ in range(600):
        seq += rnd.choice([1, 1, 2, 5])
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", "Ñ", "a "])
        value = None if rnd.random() < 0.05 else rnd.randint(-20, 40)
        rows.append((seq, key, value, rnd.choice(["x", "y", None])))
    return spark.createDataFrame(rows, "seq long, k string, v int, p string")


@pytest.mark.parametrize("width", [1, 3, 64, 1 << 22])
def test_running_matches_window(spark, keyed, width):
    aggs = [
        RunningSum("s", "v"), RunningCount("n"), RunningMin("mn", "v"), RunningMax("mx", "v"),
        RunningArgMin("amin", "v", ["p"]), RunningArgMin("amax", "v", ["p"], largest=True),
        RunningFirst("first", ["p"]), RunningMax("mx_before", "v", exclusive=True),
        RunningPeakSum("peak", F.coalesce(F.col("v"), F.lit(0))),
    ]
    got = {r.seq: r for r in running(keyed, ["k"], "seq", aggs, bucket_width=width).collect()}
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ref = keyed.select(
        "seq",
        "k",
        F.sum("v").over(w).alias("s"),
        F.count(F.lit(1)).over(w).alias("n"),
        F.min("v").over(w).alias("mn"),
        F.max("v").over(w).alias("mx"),
        F.max("v").over(before).alias("mx_before"),
        F.first("p").over(w).alias("first_p"),
        F.sum(F.coalesce("v", F.lit(0))).over(w).alias("rs"),
    ).withColumn("peak", F.max("rs").over(w))
    rows = ref.collect()
    assert len(rows) == len(got)
    by_key: dict[str, list] = {}
    for r in keyed.orderBy("seq").collect():
        by_key.setdefault(r.k, []).append(r)
    lows, highs = {}, {}
    for k, krows in by_key.items():
        low = high = None
        for r in krows:
            if r.v is not None and (low is None or r.v < low.v):
                low = r
            if r.v is not None and (high is None or r.v > high.v):
                high = r
            lows[r.seq], highs[r.seq] = low, high
    for r in rows:
        g = got[r.seq]
        assert (g.s, g.n, g.mn, g.mx, g.mx_before, g.peak) == (r.s, r.n, r.mn, r.mx, r.mx_before, r.peak)
        assert g.first.p == r.first_p
        low, high = lows[r.seq], highs[r.seq]
        assert (g.amin.v, g.amin.o0, g.amin.p) == ((low.v, low.seq, low.p) if low else (None, None, None)) or (
            g.amin is None and low is None
        )
        if high is None:
            assert g.amax is None
        else:
            assert (g.amax.v, g.amax.o0, g.amax.p) == (high.v, high.seq, high.p)


def test_global_running_max_before(spark, keyed):
    got = running(keyed, [], "seq", [RunningMax("m", "v", exclusive=True)], bucket_width=5)
    ref = keyed.select("seq", F.max("v").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)).alias("r"))
    joined = got.join(ref, "seq")
    assert joined.where(~F.col("m").eqNullSafe(F.col("r"))).count() == 0
    assert joined.count() == keyed.count()


def test_last_running_row_equals_group_total(spark, keyed):
    out = running(keyed, ["k"], "seq", [RunningSum("s", "v"), RunningCount("n")], bucket_width=4)
    last = out.groupBy("k").agg(F.max_by("s", "seq").alias("s"), F.max("n").alias("n"))
    total = keyed.groupBy("k").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"))
    assert sorted(last.collect()) == sorted(total.collect())


def test_result_does_not_depend_on_partitioning(spark, keyed):
    a = running(keyed, ["k"], "seq", [RunningSum("s", "v")], bucket_width=8)
    b = running(keyed.repartition(7, "p"), ["k"], "seq", [RunningSum("s", "v")], bucket_width=8)
    assert sorted(a.collect()) == sorted(b.collect())


def test_running_distinct_matches_first_occurrences(spark, keyed):
    got = {r.seq: r.d for r in running_distinct(keyed, ["k"], "seq", "p", "d", bucket_width=6).collect()}
    seen: dict[str, set] = {}
    for r in keyed.orderBy("seq").collect():
        s = seen.setdefault(r.k, set())
        if r.p is not None:
            s.add(r.p)
        assert got[r.seq] == len(s)


@pytest.mark.parametrize("width", [3, 1 << 22])
def test_blocks_and_sliding_sums(spark, keyed, width):
    rows = keyed.where(F.col("v").isNotNull())
    by_key: dict[str, list] = {}
    for r in rows.orderBy("seq").collect():
        by_key.setdefault(r.k, []).append(r)
    want_blocks, want_sliding = set(), {}
    for k, krows in by_key.items():
        vals = [r.v for r in krows]
        for b in range(len(vals) // 4):
            want_blocks.add((k, b + 1, sum(vals[b * 4:(b + 1) * 4])))
        for i in range(3, len(vals)):
            want_sliding[krows[i].seq] = sum(vals[i - 3:i + 1])
    got_blocks = {tuple(r) for r in block_sums(rows, ["k"], "seq", "v", 4, bucket_width=width).collect()}
    assert got_blocks == want_blocks
    got_sliding = {r.seq: r.window_sum for r in sliding_sums(rows, ["k"], "seq", "v", 4, bucket_width=width).collect()}
    assert got_sliding == want_sliding


def test_one_shuffle_of_the_rows(spark, data_root):
    """The running scan moves the full rows through exactly one exchange."""
    df = spark.read.parquet(str(data_root / "sf0.01" / "profit_records.parquet"))
    out = running(df.where(F.col("month").isNotNull()), ["month"], "seq", [RunningSum("s", "profit")])
    plan = out._jdf.queryExecution().executedPlan().toString()
    row_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(month" in line
                     and "__bucket" in line]
    assert len(row_exchanges) == 2  # the rows and the small prefix table, on the same keys
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_copies_are_collapsed_in_the_shuffle_of_the_scan(spark):
    """Rows given twice count once, and no exchange is keyed by whole rows."""
    rows = spark.createDataFrame([(1, "a", 5), (2, "a", 1), (1, "a", 5), (9, "a", 2), (9, "b", 4)], "seq long, k string, v long")
    out = running(rows.union(rows), ["k"], "seq", [RunningSum("s", "v")], bucket_width=4, copies=True)
    assert sorted(map(tuple, out.collect())) == [(1, "a", 5, 5), (2, "a", 1, 6), (9, "a", 2, 8), (9, "b", 4, 4)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(seq" in line]


def test_empty_input_keeps_the_schema(spark):
    empty = spark.createDataFrame([], "seq long, k string, v int")
    out = running(empty, ["k"], "seq", [RunningSum("s", "v"), RunningArgMin("m", "v", [])])
    assert out.count() == 0
    assert out.columns == ["seq", "k", "v", "s", "m"]


def test_negative_and_sparse_order_values(spark):
    seqs = [-9_000_000_000, -5, -1, 0, 3, 10**12, 10**15 + 7]
    df = spark.createDataFrame([(s, "a", i + 1) for i, s in enumerate(seqs)], "seq long, k string, v int")
    got = [r.s for r in running(df, ["k"], "seq", [RunningSum("s", "v")], bucket_width=4).orderBy("seq").collect()]
    assert got == [1, 3, 6, 10, 15, 21, 28]


def test_one_key_over_many_buckets(spark):
    n = 5000
    df = spark.range(n).select(F.col("id").alias("seq"), F.lit("hot").alias("k"), (F.col("id") % 7 - 3).alias("v"))
    out = running(df, ["k"], "seq", [RunningSum("s", "v"), RunningPeakSum("p", "v"), RunningCount("n")],
                  bucket_width=37)
    rows = out.orderBy("seq").collect()
    total = peak = 0
    for i, r in enumerate(rows):
        total += (i % 7) - 3
        peak = total if i == 0 else max(peak, total)
        assert (r.s, r.p, r.n) == (total, peak, i + 1)


def test_auto_bucket_width_follows_the_density_of_the_order_column(spark):
    from tallyflow.operators.running import auto_bucket_width

    dense = spark.range(1000).withColumnRenamed("id", "seq")
    sparse = spark.range(1000).select((F.col("id") * 1000).alias("seq"))
    assert auto_bucket_width(dense, "seq", 100) == 100
    assert auto_bucket_width(sparse, "seq", 100) == (999 * 1000 + 1) * 100 // 1000
    empty = spark.createDataFrame([], "seq long")
    assert auto_bucket_width(empty, "seq", 100) == 100
