"""Written text outputs, and the shape of the physical plans.

Text lines are compared exactly.  Plan checks: batch reports run without
Python workers, scans read only the columns a report uses, and the
running scan never puts a whole key into one window partition.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from tallyflow.plans import cabs, persons, profits, visits, words
from tallyflow.sources.tables import TRIP_LAYOUT, parse_delimited


def _lines(spark, folder) -> list[str]:
    return sorted(r.value for r in spark.read.text(str(folder)).collect())


def _one_part_file(folder) -> bool:
    return len([p for p in Path(folder).glob("part-*") if p.stat().st_size > 0]) == 1


def test_visit_counts_shuffle_no_raw_lines(spark, data_root):
    """Lines are read before copies are collapsed, so no exchange carries their text."""
    counts = visits.per_site_window(visits.lines_table(spark, str(data_root / "sf0.001")))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning(seq" in line]
    assert shuffled and not any("line#" in line for line in shuffled)


def test_batch_report_writes_one_file_per_report(spark, tmp_path):
    rows = [
        (1, "c1,P1,Mini,Ari,yes,North,Port,4"),
        (2, "c2,P2,SUV,Bo,YES,North,Park,1"),
        (3, "c2,P2,SUV,Bo,yes,South,Park,2"),
    ]
    trips = parse_delimited(spark.createDataFrame(rows, "seq long, value string"), TRIP_LAYOUT)
    out = str(tmp_path)
    report = cabs.batch_report(spark, trips, out)
    assert report.count() == 1 + 2 + 2
    assert _lines(spark, f"{out}/reports/report=top_destination") == ["(Port,4)"]
    assert _lines(spark, f"{out}/reports/report=avg_by_pickup") == ["(North,2.5)", "(South,2.0)"]
    assert _lines(spark, f"{out}/reports/report=avg_by_driver") == ["(Ari,4.0)", "(Bo,1.5)"]
    for name in ("top_destination", "avg_by_pickup", "avg_by_driver"):
        assert _one_part_file(f"{out}/reports/report={name}")


def test_join_lines_are_unquoted(spark, data_root, tmp_path):
    base = str(data_root / "sf0.001")
    for how, sep in (("inner", " "), ("right", ",")):
        joined = persons.join_job(spark, base, how, str(tmp_path))
        lines = _lines(spark, tmp_path / f"{how}_join")
        assert len(lines) == joined.count()
        first = sorted(joined.collect(), key=lambda r: (r.person_id, str(r.name), str(r.place)))[0]
        expected = sep.join("null" if v is None else str(v) for v in first)
        assert expected in lines
        assert all('"' not in line for line in lines)


def test_line_count_output(spark, data_root, tmp_path):
    lines = words.lines_table(spark, str(data_root / "sf0.001"))
    counts = words.line_count_job(spark, lines, str(tmp_path))
    written = _lines(spark, tmp_path / "line_counts")
    assert sorted(f"{r.line} {r.occurrences}" for r in counts.collect()) == written


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_REPORTS = [
    cabs.trips_top_destination, cabs.trips_avg_by_pickup, cabs.driver_trip_summary,
    cabs.trips_running_peak_by_pickup, cabs.trips_running_top_destination,
    cabs.trips_running_distinct_pickups_by_driver, cabs.trips_event_time_window_passengers,
    persons.person_place_counts, profits.profit_running_max_by, profits.profit_month_leader,
    visits.visits_running_distinct_users, visits.visits_top_site_window, visits.visits_event_time_window_counts,
    visits.visits_running_distinct_users_approx, words.prefix_token_count,
]


@pytest.mark.parametrize("report", BATCH_REPORTS, ids=lambda f: f.__name__)
def test_batch_plans_stay_in_the_jvm(spark, data_root, report):
    plan = _plan(report(spark, str(data_root / "sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_used_columns(spark, data_root):
    plan = _plan(cabs.trips_top_destination(spark, str(data_root / "sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("plate" not in s and "cab_type" not in s and "reported_at" not in s for s in schemas)


def test_windows_are_never_keyed_by_the_raw_key_alone(spark, data_root):
    """Running windows partition by key and seq bucket, never by the key alone."""
    plan = _plan(profits.profit_running_sum(spark, str(data_root / "sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line and "unboundedpreceding$(), currentrow$()" in line]
    assert windows
    assert all("__bucket" in line for line in windows)


def test_rows_are_scanned_without_the_sketches_of_earlier_buckets(spark, data_root):
    """A sketch is far larger than a visit, so it joins the rows as they leave the window, not before they are sorted for it."""
    lines = _plan(visits.visits_running_distinct_users_approx(spark, str(data_root / "sf0.001"))).splitlines()
    join = next(n for n, line in enumerate(lines) if "Join [website" in line)
    scan = next(n for n, line in enumerate(lines) if "Window [hll_sketch_agg" in line)
    assert join < scan


def test_delimited_text_round_trip_batch_and_stream(spark, tmp_path):
    """Lines written as space-delimited text read back to the same typed rows, in batch and as a stream."""
    from tallyflow.operators.joins import filled_join
    from tallyflow.sinks.text import delimited_line, write_lines
    from tallyflow.sources.tables import PERSON_LAYOUT, read_delimited
    from tallyflow.streaming.sources import stream_delimited

    names = spark.createDataFrame([(1, "Ari"), (2, "Bo"), (3, "Cy Dee")], "person_id long, name string")
    write_lines(names, str(tmp_path / "names"), delimited_line(["person_id", "name"], ","), ["person_id"])
    batch = read_delimited(spark, str(tmp_path / "names"), PERSON_LAYOUT)
    assert sorted(batch.collect()) == sorted(names.collect())
    stream = stream_delimited(spark, str(tmp_path / "names"), PERSON_LAYOUT)
    q = stream.writeStream.format("memory").queryName("names_round_trip").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(spark.table("names_round_trip").collect()) == sorted(names.collect())
    places = spark.createDataFrame([(1, "Oslo"), (4, "Lima")], "person_id long, place string")
    hinted = filled_join(batch, places, "person_id", "full", hint="shuffle_hash")
    assert hinted.count() == 4
    assert "ShuffledHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sep", [",", " ", "|", "."])
def test_parse_delimited_takes_the_separator_literally(spark, sep):
    from tallyflow.sources.tables import PLACE_LAYOUT, parse_delimited

    lines = spark.createDataFrame([(f"7{sep}Oslo{sep}extra",), (f"8{sep}",)], "value string")
    got = sorted(tuple(r) for r in parse_delimited(lines, PLACE_LAYOUT, sep).collect())
    assert got == [(7, "Oslo"), (8, "")]


def test_a_missing_field_fails_the_job_that_reads_it(spark):
    from tallyflow.sources.tables import PLACE_LAYOUT, parse_delimited

    places = parse_delimited(spark.createDataFrame([("7,Oslo",), ("8",)], "value string"), PLACE_LAYOUT)
    assert sorted(r.person_id for r in places.select("person_id").collect()) == [7, 8]
    with pytest.raises(Exception, match="INVALID_ARRAY_INDEX"):
        places.collect()


def test_ingest_writes_typed_and_quarantined_rows_in_one_table(spark, tmp_path):
    from pyspark.sql import functions as F

    from tallyflow.sinks.validated import read_quarantine

    # Made-up reports: one unreadable passenger count, one redelivered copy.
    rows = [
        (1, "c1,P1,Mini,Ari,yes,North,Port,4"),
        (2, "c2,P2,SUV,Bo,YES,North,Park,two"),
        (3, "c3,P3,Mini,Cy,no,'null','null','NULL'"),
        (1, "c1,P1,Mini,Ari,yes,North,Port,4"),
    ]
    trips = parse_delimited(spark.createDataFrame(rows, "seq long, value string"), TRIP_LAYOUT)
    trips = trips.withColumn("reported_at", F.lit(None).cast("timestamp"))
    typed = cabs.ingest(trips, str(tmp_path))
    assert sorted((r.seq, r.passengers, r.pickup) for r in typed.collect()) == [(1, 4, "North"), (3, None, None)]
    bad = read_quarantine(spark, f"{tmp_path}/records", ["seq"], cabs.RAW_TRIP_FIELDS).collect()
    assert [(r.seq, r.passengers, r.reason) for r in bad] == [(2, "two", "unreadable passengers")]
