"""Stream jobs equal their batch forms, whatever order files arrive in.

A feed is cut into three files that arrive last part first.  The job runs over
two of them and stops; then the third arrives, together with copies of records
delivered before, and the job resumes.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyflow.operators.distinct import running_distinct
from tallyflow.operators.running import RunningArgMin, RunningPeakSum, RunningSum, running
from tallyflow.plans import cabs, numbers, people, profits, series, visits
from tallyflow.streaming import jobs
from tallyflow.streaming.sources import stream_feed, stream_table
from tallyflow.streaming.stored_distinct import StoredDistinct
from tallyflow.streaming.stored_scan import StoredScan


def _deliver(feed: Path, name: str, table: pa.Table) -> None:
    feed.mkdir(exist_ok=True)
    pq.write_table(table, feed / f"{name}.parquet")


JOBS = [
    ("cab_trips", jobs.cab_reports, lambda t: cabs.running_reports(t).select("report", "seq", "group_key", "value"), ["pickup_peak", "pickup_avg", "driver_avg"]),
    ("profit_records", jobs.sales_rolling, profits.rolling_report, ["running_sum", "running_min", "running_min_by", "running_max", "running_max_by"]),
    ("profit_records", jobs.sales_reduce, profits.running_reduce, ["running_reduce"]),
    ("people_roster", jobs.name_counts, lambda t: people.running_name_counts(t).drop("received_at"), ["running_name_count"]),
    ("series_readings", jobs.block_sums, series.series_blocks, ["block_sums"]),
    ("signed_numbers", jobs.parity, numbers.tag_parity, ["even", "odd"]),
    ("site_visit_lines", jobs.site_visits, visits.per_site_window, ["site_counts"]),
]


@pytest.mark.parametrize("table, job, batch, outputs", JOBS, ids=[j[1].__name__ for j in JOBS])
def test_files_in_any_order_across_a_restart(spark, data_root, tmp_path, table, job, batch, outputs):
    source = pq.read_table(data_root / "sf0.001" / f"{table}.parquet").slice(0, 1500)
    whole, feed, out = tmp_path / "whole.parquet", tmp_path / "feed", str(tmp_path / "out")
    pq.write_table(source, whole)
    expected = batch(spark.read.parquet(str(whole)))
    copies = table in ("cab_trips", "site_visit_lines")
    _deliver(feed, "a", source.slice(1000))
    _deliver(feed, "b", source.slice(500, 500))
    stream = stream_feed(spark, str(feed), spark.read.parquet(str(whole)).schema, max_files_per_trigger=1)
    job(stream, out)
    _deliver(feed, "c", pa.concat_tables([source.slice(0, 500), source.slice(900, 200)]) if copies else source.slice(0, 500))
    rows = job(stream, out)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, expected.select(*rows.columns).collect()), key=str)
    assert sum(spark.read.text(f"{out}/{name}").count() for name in outputs) == rows.count()


def test_visits_at_one_instant_are_all_counted(spark, tmp_path):
    # Click lines made up for the test; four of five arrive at the same instant, in files of their own.
    lines = spark.createDataFrame([(i, f"2026-05-01 00:00:0{i // 4}", f"u{i},n,1.1.1.1,DE,a.example,5") for i in range(5)], "seq bigint, at string, line string")
    lines = lines.select("seq", F.to_timestamp("at").alias("received_at"), "line")
    for i in range(5):
        lines.where(F.col("seq") == i).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
    feed = stream_feed(spark, f"{tmp_path}/feed", lines.schema, max_files_per_trigger=1)
    assert sum(r.visits for r in jobs.site_visits(feed, f"{tmp_path}/windows", "1 second").collect()) == 5
    assert sum(r.visits for r in jobs.wall_clock_visits(feed, f"{tmp_path}/clock").collect()) == 5


def test_tables_as_folders_by_uri_and_empty_feeds(spark, tmp_path):
    rows = spark.createDataFrame([(1, 4), (2, 5), (3, None)], "seq bigint, n int")
    rows.repartition(2).write.parquet(f"{tmp_path}/full/signed_numbers.parquet")
    rows.limit(0).write.parquet(f"{tmp_path}/empty/signed_numbers.parquet")
    assert jobs.number_parity_split(spark, f"file://{tmp_path}/full").count() == 2
    assert jobs.parity(stream_table(spark, f"file://{tmp_path}/empty", "signed_numbers"), f"{tmp_path}/out").count() == 0


def test_registered_jobs_resume(spark, tmp_path):
    folder = f"{tmp_path}/feeds/signed_numbers.parquet"
    for n in (1, 2):
        spark.createDataFrame([(n, n)], "seq bigint, n int").write.mode("append").parquet(folder)
        assert jobs.number_parity_split(spark, f"{tmp_path}/feeds", f"{tmp_path}/out").count() == n


def test_top_destination_is_one_line(spark, tmp_path):
    trip = ("id_1", "p", "Saloon", "Ann", "yes", "Zone 1", "Zone 2", "3")
    names = ["cab_id", "plate", "cab_type", "driver", "ongoing", "pickup", "destination", "passengers"]
    spark.createDataFrame([(1, None, *trip), (2, None, *trip)], "seq bigint, reported_at timestamp, " + ", ".join(f"{n} string" for n in names)).write.parquet(f"{tmp_path}/cab_trips.parquet")
    cabs.trips_top_destination(spark, str(tmp_path), f"{tmp_path}/out")
    assert [r.value for r in spark.read.text(f"{tmp_path}/out/top_destination").collect()] == ["(Zone 2,6)"]


def test_latest_report_per_cab_and_busiest_hour(spark, data_root):
    trips = [("a", 1, 5, "x"), ("a", 2, 3, "late"), ("a", 3, 5, None), ("b", 4, None, "y")]
    rows = spark.createDataFrame(trips, "cab_id string, seq bigint, t int, plate string").withColumn("reported_at", F.timestamp_seconds("t"))
    rows = rows.withColumns({c: F.lit("v") for c in ("cab_type", "driver", "ongoing", "pickup", "destination", "passengers")})
    assert [(r.cab_id, r.seq, r.plate) for r in cabs.current_status(rows).collect()] == [("a", 3, None)]
    # Click lines made up for the test: one visit at 1:00, two at 2:00, two at 5:00.
    lines = spark.createDataFrame([(i, h * 3600 + i, "u,n,i,DE,a.example,1") for i, h in enumerate([1, 2, 2, 5, 5])], "seq bigint, t int, line string")
    best = visits.busiest_inner_window(lines.select("seq", F.timestamp_seconds("t").alias("received_at"), "line")).collect()
    assert [(r.max_visits, r.busiest_start.hour, r.outer_start.hour) for r in best] == [(2, 2, 0)]


def test_new_records_replace_their_own_buckets_only(spark, tmp_path):
    rows = spark.createDataFrame([(n, n % 3, n * 7 % 11 - 3) for n in range(100)], "seq bigint, k int, v int")
    aggs = [RunningSum("total", "v"), RunningPeakSum("peak", "v"), RunningArgMin("low", "v", ["seq"])]
    scan = lambda part, whole=False: StoredScan(f"{tmp_path}/scan", whole)(part, ["k"], "seq", aggs, bucket_width=10)
    files = lambda: {p.parent.name: p.name for p in tmp_path.glob("scan/rows/*/*.parquet")}
    scan(rows.where("seq < 60 and seq != 33"))
    before = files()
    # A late record and two new ones, one of them delivered twice.
    late = scan(rows.where("seq in (33, 61, 62)").union(rows.where("seq = 61")))
    assert {name for name, file in files().items() if before.get(name) != file} == {"__bucket=3", "__bucket=6"}
    assert late.agg(F.min("seq")).first()[0] == 30
    scan(rows.where("seq > 55"))
    expected = running(rows, ["k"], "seq", aggs, bucket_width=10)
    assert sorted(map(tuple, scan(rows.limit(0), True).collect())) == sorted(map(tuple, expected.collect()))


def test_event_time_windows_are_written_once_complete(spark, tmp_path):
    # Reports made up for the test: hours 1 to 9 in order, then one 3 hours late, then hour 12.
    hours = [1, 2, 3, 5, 9, 6, 12]
    trips = spark.createDataFrame([(n, h, "Zone 1", "2") for n, h in enumerate(hours)], "seq bigint, h int, pickup string, passengers string")
    trips = trips.select("seq", F.timestamp_seconds(F.col("h") * 3600 + 60).alias("reported_at"), "pickup", "passengers")
    out, written = f"{tmp_path}/out", []
    for first, last in ((0, 3), (4, 5), (6, 6)):
        trips.where(F.col("seq").between(first, last)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        feed = stream_feed(spark, f"{tmp_path}/feed", trips.schema)
        rows = jobs.event_time_windows(feed, cabs.hourly_pickup_passengers, "reported_at", "1 hour", "2 hours", out)
        hour = lambda df: sorted(r.window_start.hour for r in df.collect())
        written.append((hour(spark.read.parquet(f"{out}/windows")), hour(spark.read.parquet(f"{out}/open_windows"))))
    assert written == [([1, 2], [3, 5]), ([1, 2, 3, 5], [9]), ([1, 2, 3, 5, 9], [12])]
    assert hour(rows) == [1, 2, 3, 5, 9, 12]
    assert [r.seq for r in spark.read.parquet(f"{out}/late").collect()] == [5]


def test_click_outputs_lie_in_folders_of_the_processing_hour(spark, data_root, tmp_path):
    jobs.site_visits(stream_table(spark, str(data_root / "sf0.001"), "site_visit_lines"), str(tmp_path))
    for name in ("site_counts", "window_max", "window_min", "avg_time", "distinct_lines"):
        assert 1 <= len(list(tmp_path.glob(f"{name}/hour=*"))) <= 2


def test_click_outputs_go_on_from_the_last_run(spark, tmp_path):
    # Click lines made up for the test: one per hour for four days; every line comes back after 7 or more hours.
    lines = spark.range(96).selectExpr("id as seq", "timestamp_seconds(id * 3600) as received_at",
                                       "concat('u', id % 7, ',n,i,DE,', if(id % 2 = 0, 'a', 'b'), '.example,', id % 3) as line")
    out, reads = f"{tmp_path}/out", []
    # The first day comes last but one, so first occurrences move; the last file repeats known records.
    for part in ("seq >= 24 and seq < 72", "seq < 24", "seq >= 72 or seq = 30"):
        lines.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        counts = jobs.site_visits(stream_feed(spark, f"{tmp_path}/feed", lines.schema), out, "2 hours", "4 hours")
        reads.append({file.parent.name: file.name for file in (tmp_path / "out/rows").glob("part=*/*.parquet")})
    text = lambda name: sorted(r.value for r in spark.read.text(f"{out}/{name}").collect())
    expected = lambda rows: sorted(f"({r.website},{r[-1]})" for r in rows.collect())
    assert sorted(counts.collect()) == sorted(visits.per_site_window(lines, "2 hours").collect())
    assert text("site_counts") == expected(visits.per_site_window(lines, "2 hours"))
    assert text("window_max") == expected(visits.site_window_extreme(lines, True, "2 hours", "4 hours"))
    assert text("window_min") == expected(visits.site_window_extreme(lines, False, "2 hours", "4 hours"))
    assert text("avg_time") == expected(visits.avg_time_window(lines, "2 hours"))
    assert text("distinct_lines") == expected(visits.running_distinct_lines(lines))
    # The third day had no new visits after the first run.
    assert reads[0]["part=2"] == reads[2]["part=2"] and reads[0]["part=1"] != reads[2]["part=1"]


def test_distinct_counts_follow_first_occurrences_that_move(spark, tmp_path):
    rows = spark.createDataFrame([(n, n % 2, n * n % 13 if n % 5 else None) for n in range(60)], "seq bigint, k int, v int")
    expected = {(r.seq, r.distinct_count) for r in running_distinct(rows, ["k"], "seq", "v").collect()}
    got = {}
    for number, part in enumerate(["seq >= 40", "seq between 20 and 45", "seq between 20 and 45", "seq < 20"]):
        # The third call repeats the second micro-batch, as after a stop.
        counts = StoredDistinct(f"{tmp_path}/counts", min(number, 1) if number < 3 else 2)
        got |= {r.seq: r.distinct_count for r in counts(rows.where(part), ["k"], "seq", "v", bucket_width=10).collect()}
    assert set(got.items()) == expected
