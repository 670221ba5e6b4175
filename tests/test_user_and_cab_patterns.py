"""Sessions, idle waits and common audiences on small cases made up for the test, with known answers."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from tallyflow.plans import cabs, visits
from tallyflow.streaming import jobs
from tallyflow.streaming.sources import stream_feed


def click_lines(spark, clicks):
    """Raw lines from (seq, minute, user, website)."""
    rows = [(seq, minute * 60, f"{user},n,1.1.1.1,DE,{site},5") for seq, minute, user, site in clicks]
    return spark.createDataFrame(rows, "seq bigint, t bigint, line string").select("seq", F.timestamp_seconds("t").alias("received_at"), "line")


def test_sessions_over_stops_copies_and_midnight(spark, tmp_path):
    deliveries = [
        [(1, 1420, "a", "x"), (2, 1425, "b", "x"), (3, 1445, "a", "y")],
        # Line 3 again, then a's session goes on; b's next line comes exactly half an hour after its first.
        [(3, 1445, "a", "y"), (4, 1455, "b", "x"), (5, 1474, "a", "x")],
        # Line 1 again, long after.
        [(1, 1420, "a", "x"), (6, 1600, "c", "z")],
        [(7, 1601, "c", "z")],
    ]
    minutes = lambda r: (r.user_id, r.start // 60, r.end // 60, r.visits, r.websites)
    found = lambda df: sorted(minutes(r) for r in df.select("user_id", "visits", "websites", F.unix_seconds("session_start").alias("start"),
                                                            F.unix_seconds("session_end").alias("end")).collect())
    written = []
    for lines in deliveries:
        rows = click_lines(spark, lines)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        result = jobs.user_sessions(stream_feed(spark, f"{tmp_path}/feed", rows.schema), f"{tmp_path}/out")
        written.append(len(found(spark.read.parquet(f"{tmp_path}/out/sessions"))))
    assert found(result) == [("a", 1420, 1474, 3, 2), ("b", 1425, 1425, 1, 1), ("b", 1455, 1455, 1, 1), ("c", 1600, 1601, 2, 1)]
    assert written == [0, 1, 3, 3]


def test_idle_waits_over_several_days(spark):
    # Cab a: a trip to X, idle from hour 1 to hour 100, a trip to Y and at once another to Z, idle at the end.  Cab b starts idle.
    reports = [("a", 0, "yes", "X"), ("a", 1, "no", None), ("a", 50, None, "W"), ("a", 99, "no", "W"), ("a", 100, "YES", "Y"), ("a", 101, "yes", "Z"),
               ("a", 102, "no", None), ("b", 0, "no", "V"), ("b", 2, "yes", None), ("b", 3, "no", None), ("b", 4, "yes", "X"), ("b", None, "no", "X")]
    rows = spark.createDataFrame([(n, *r) for n, r in enumerate(reports)], "seq bigint, cab_id string, h int, ongoing string, destination string")
    rows = rows.withColumn("reported_at", F.timestamp_seconds(F.col("h") * 3600))
    assert [tuple(r) for r in cabs.idle_waits(rows.union(rows.limit(4))).collect()] == [("X", 1, 99 * 3600.0, 99 * 3600.0)]


def test_common_audiences_with_a_user_on_every_website(spark):
    rng = random.Random(2)
    audience = {"everywhere": {f"s{n}" for n in range(30)}} | {f"u{k}": {f"s{rng.randrange(30)}" for _ in range(rng.randrange(6))} for k in range(40)}
    clicks = [(n, n, user, site) for n, (user, site) in enumerate((u, s) for u, sites in audience.items() for s in sorted(sites) for _ in range(2))]
    users = {site: {u for u, sites in audience.items() if site in sites} for site in audience["everywhere"]}
    expected = {(a, b, len(users[a] & users[b]), len(users[a] & users[b]) / len(users[a] | users[b])) for a, b in combinations(sorted(users), 2)}
    assert {tuple(r) for r in visits.audience_overlap(click_lines(spark, clicks), sites_per_task=4).collect()} == expected
