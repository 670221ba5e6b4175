"""Structured Streaming jobs: each takes what its feed has to offer, and goes on from there when run again.

A job is run with an ``out_dir`` and resumes in it.  Its micro-batches write to
folders of their own or replace whole partitions, so that one repeated after a
stop changes nothing.  There are three kinds:

* running reports (:func:`run_scan`) merge new records into a stored scan and
  renew the text of the buckets from the first changed one on;
* windows of event time and sessions write each result once, when complete, and
  what was still open when the input ended apart from those;
* other reports (:func:`run_job`) land their feed and compute their rows from
  all landed records.

Records are told apart by their exact ``seq``, and running values follow its
order, so their files may arrive in any order or more than once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.fields import half_up_2dp, tuple_text
from tallyflow.operators.running import DEFAULT_BUCKET_WIDTH
from tallyflow.operators.windows import duration_us, outer_window_extreme, window_start
from tallyflow.plans import cabs, numbers, people, profits, series, visits
from tallyflow.session import folder_names, new_run_dir, path_exists
from tallyflow.sinks.text import delimited_line
from tallyflow.streaming.sources import stream_table
from tallyflow.streaming.stored_distinct import StoredDistinct
from tallyflow.streaming.stored_scan import StoredScan

# Text files roll over to a new part file after this many lines.
ROLL_RECORDS = 1_000_000


@dataclass
class TextOutput:
    """One text output of a job: which rows, which line, how files are laid out."""

    name: str
    line: Column
    where: Column | None = None
    order: Sequence[str] = ("seq",)
    single_file: bool = False
    hourly: str | None = None  # timestamp column whose hour names the folder


def consume(feed: DataFrame, step: Callable[[DataFrame, int], None], out_dir: str, name: str) -> None:
    """Give each micro-batch of what the feed has to offer to ``step``, which must bear being repeated after a stop."""
    query = (feed.writeStream.foreachBatch(step).option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the micro-batches that have a finished folder ``batch=<number>`` below ``path``."""
    return [int(name.removeprefix("batch=")) for name in folder_names(spark, path) if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def land(feed: DataFrame, out_dir: str) -> DataFrame:
    """Add what the feed has to offer to ``<out_dir>/landed``; returns all records landed so far.

    Every micro-batch has a folder of its own, which a replay writes again.
    ``landed_at`` is the processing time of the micro-batch that brought the record.
    """
    path, spark = f"{out_dir}/landed", feed.sparkSession
    rows = feed.withColumn("landed_at", F.current_timestamp())
    consume(rows, lambda batch, number: batch.write.mode("overwrite").parquet(f"{path}/batch={number}"), out_dir, "landed")
    if not path_exists(spark, path):
        return spark.createDataFrame([], rows.schema)
    return spark.read.schema(rows.schema).parquet(path)


def write_text(rows: DataFrame, out: TextOutput, path: str) -> None:
    """Write one text output, in the order of its rows within each file."""
    lines = rows.where(out.where) if out.where is not None else rows
    parts = ["hour"] if out.hourly else []
    if out.hourly:
        lines = lines.withColumn("hour", F.date_format(F.col(out.hourly), "yyyy-MM-dd--HH"))
    lines = lines.select(*parts, *out.order, out.line.alias("value"))
    if out.single_file:
        lines = lines.repartition(1)
    lines = lines.sortWithinPartitions(*parts, *out.order).select(*parts, "value")
    writer = lines.write.mode("overwrite").option("maxRecordsPerFile", ROLL_RECORDS)
    (writer.partitionBy(*parts) if parts else writer).text(path)


def run_job(feed: DataFrame, report: Callable[[DataFrame], DataFrame], outputs: Sequence[TextOutput], out_dir: str) -> DataFrame:
    """Land the available input, then write the report of all landed records; returns its rows."""
    report(land(feed, out_dir)).write.mode("overwrite").parquet(f"{out_dir}/rows")
    rows = feed.sparkSession.read.parquet(f"{out_dir}/rows")
    for out in outputs:
        write_text(rows, out, f"{out_dir}/{out.name}")
    return rows


def _by_bucket(rows: DataFrame, columns: Sequence[Column], order: Sequence[str]) -> DataFrameWriter:
    """A writer of one ordered file per bucket of arrival positions, in place of what these buckets held."""
    bucket = F.expr(f"seq div {DEFAULT_BUCKET_WIDTH}").alias("bucket")
    keys = [F.col(c).alias(f"__{c}") for c in order]
    dealt = rows.select(bucket, *keys, *columns).repartition("bucket").sortWithinPartitions("bucket", *[f"__{c}" for c in order])
    return dealt.drop(*[f"__{c}" for c in order]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket")


def write_hourly(rows: DataFrame, line: Column, part: Column, order: Sequence[str], path: str) -> None:
    """Write lines to ``<path>/hour=<hour>/part=<part>``, in place of what these parts held.

    The hour is that of the first time a part was written; it stays in that
    folder.  Large parts are split into several files, each in order.
    """
    spark = rows.sparkSession
    files = spark.read.text(path).inputFiles() if folder_names(spark, path) else []
    places = {int(place[2]): place[1] for place in (re.search("/hour=([^/]+)/part=([^/]+)/", file) for file in files) if place}
    lines = rows.select(F.date_format(F.current_timestamp(), "yyyy-MM-dd--HH").alias("hour"), part.alias("part"), *order, line.alias("value"))
    if places:
        known = spark.createDataFrame(list(places.items()), "part bigint, known string")
        lines = lines.join(known, "part", "left").withColumn("hour", F.coalesce("known", "hour"))
    lines = lines.hint("rebalance", F.col("part")).sortWithinPartitions("hour", "part", *order).select("hour", "part", "value")
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", ROLL_RECORDS)
     .partitionBy("hour", "part").text(path))


def run_scan(feed: DataFrame, report: Callable[..., DataFrame], outputs: Sequence[TextOutput], out_dir: str) -> DataFrame:
    """Merge the available input into a stored scan and renew the text of the buckets it changed; returns all rows.

    ``report`` takes records and the scan to use.  Each text output has one
    file per bucket of arrival positions, in order, so the lines of earlier
    buckets are neither read nor written again.
    """
    def step(batch: DataFrame, _number: int) -> None:
        rows = report(batch, scan=StoredScan(f"{out_dir}/scan")).persist()
        for out in outputs:
            lines = rows.where(out.where) if out.where is not None else rows
            _by_bucket(lines, [out.line.alias("value")], out.order).text(f"{out_dir}/{out.name}")
        rows.unpersist()

    consume(feed, step, out_dir, "scan")
    return report(feed.sparkSession.createDataFrame([], feed.schema), scan=StoredScan(f"{out_dir}/scan", whole=True))


# ---------------------------------------------------------------- jobs: (feed, out_dir) -> rows


def cab_reports(trips: DataFrame, out_dir: str) -> DataFrame:
    """Per report record: pickup peak totals, pickup means and driver means, each as ``key,value`` lines in one file."""
    value = (F.when(F.col("report") == "pickup_peak", F.col("total").cast("string"))
             .when(F.col("report") == "driver_avg", half_up_2dp("total", "count")).otherwise(F.col("value").cast("string")))
    line = F.concat_ws(",", "group_key", value)
    outputs = [TextOutput(name, line, F.col("report") == name) for name in ("pickup_peak", "pickup_avg", "driver_avg")]
    return run_scan(trips, cabs.running_reports, outputs, out_dir).select("report", "seq", "group_key", "value")


def cab_status(trips: DataFrame, out_dir: str) -> DataFrame:
    """One row per cab, its latest report, whatever order reports arrive in."""
    return run_job(trips, cabs.current_status, [], out_dir)


def sales_rolling(sales: DataFrame, out_dir: str) -> DataFrame:
    """Five running reports per month, one file each of ``(month,category,product,profit,1)`` lines."""
    line = tuple_text("month", "category", "product", "profit", "unit")
    outputs = [TextOutput(f"running_{r}", line, F.col("report") == r) for r in profits.ROLLING_REPORTS]
    return run_scan(sales, profits.rolling_report, outputs, out_dir)


def sales_reduce(sales: DataFrame, out_dir: str) -> DataFrame:
    """Running profit sum and line count per month, as comma-delimited lines."""
    line = delimited_line(["month", "category", "product", "profit_sum", "row_count"], ",")
    return run_scan(sales, profits.running_reduce, [TextOutput("running_reduce", line)], out_dir)


def sales_projection(sales: DataFrame, out_dir: str) -> DataFrame:
    """Every sales line with a profit as ``month,category,product,profit,1``."""
    line = delimited_line(["month", "category", "product", "profit", "unit"], ",")
    return run_job(sales, profits.projection, [TextOutput("projection", line)], out_dir)


def name_counts(roster: DataFrame, out_dir: str) -> DataFrame:
    """Running first-name counts as ``first_name,count`` lines in one file."""
    output = TextOutput("running_name_count", delimited_line(["first_name", "running_count"], ","))
    return run_scan(roster, people.running_name_counts, [output], out_dir).drop("received_at")


def block_sums(readings: DataFrame, out_dir: str) -> DataFrame:
    """Ten-reading block sums per series, in hourly folders of the time they were computed.

    Positions within the series are kept between runs, so a run reads new
    readings only and late ones move the blocks after them.
    """
    scan = f"{out_dir}/scan"
    consume(readings, lambda batch, _number: series.numbered_readings(batch, StoredScan(scan)), out_dir, "scan")
    none = readings.sparkSession.createDataFrame([], readings.schema)
    rows = series.series_blocks(none, scan=StoredScan(scan, whole=True)).withColumn("processed_at", F.current_timestamp())
    output = TextOutput("block_sums", delimited_line(["series_id", "block_no", "block_sum"], ","),
                        order=("series_id", "block_no"), hourly="processed_at")
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    rows = readings.sparkSession.read.parquet(f"{out_dir}/rows")
    write_text(rows, output, f"{out_dir}/block_sums")
    return rows.drop("processed_at")


def parity(values: DataFrame, out_dir: str) -> DataFrame:
    """Route integers to ``even`` and ``odd`` folders as ``(tag,n)`` lines."""
    outputs = [TextOutput(tag, tuple_text("tag", "n"), F.col("tag") == tag) for tag in ("even", "odd")]
    return run_job(values, numbers.tag_parity, outputs, out_dir)


def site_visits(lines: DataFrame, out_dir: str, length: str = visits.CLICK_WINDOW, outer: str | None = None) -> DataFrame:
    """Window counts per website, their maxima and minima, mean times and running distinct lines, one text output each.

    Lines are ``(website,value)`` in folders of the hour in which they were
    first computed.  Landed visits are kept by day of arrival, and new ones renew
    the windows of their days only.  Returns the window counts.
    """
    spark, landed, counts = lines.sparkSession, f"{out_dir}/landed", f"{out_dir}/rows"
    outer = outer or length
    # Whole outer windows that last a day together, or one that lasts longer.
    span = duration_us(outer) * max(1, duration_us("1 day") // duration_us(outer))
    part = lambda time: F.expr(f"coalesce((unix_micros({time}) - pmod(unix_micros({time}), {span})) div {span}, -1)")
    replace = lambda rows, *parts: rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)

    def step(batch: DataFrame, number: int) -> None:
        new = batch.select("seq", "received_at", "line", part("received_at").alias("part"), F.lit(number).alias("batch"))
        replace(new, "part", "batch").parquet(landed)
        changed = [r.part for r in batch.select(part("received_at").alias("part")).distinct().collect()]
        if not changed:
            return
        days = spark.read.parquet(landed).where(F.col("part").isin(changed)).select("seq", "received_at", "line")
        found = visits.per_site_window(days, length)
        replace(found.withColumn("part", part("window_start")), "part").parquet(counts)
        found = spark.read.parquet(counts).where(F.col("part").isin(changed)).drop("part")
        extreme = lambda largest: outer_window_extreme(found, "window_start", outer, ["website"], "visits", largest, "visits")
        windows = {"site_counts": found, "window_max": extreme(True), "window_min": extreme(False), "avg_time": visits.avg_time_window(days, length)}

        def write_windows(name: str) -> None:
            time, value = windows[name].columns[0], windows[name].columns[-1]
            write_hourly(windows[name], tuple_text("website", value), part(time), [time, "website"], f"{out_dir}/{name}")

        def write_distinct() -> None:
            rows = visits.running_distinct_lines(batch, count=StoredDistinct(f"{out_dir}/distinct", number))
            bucket = F.expr(f"seq div {DEFAULT_BUCKET_WIDTH}")
            write_hourly(rows, tuple_text("website", "distinct_lines"), bucket, ["seq"], f"{out_dir}/distinct_lines")

        # The outputs don't depend on each other, so their jobs share the cluster.
        with ThreadPoolExecutor(len(windows) + 1) as pool:
            for done in [pool.submit(write_distinct), *[pool.submit(write_windows, name) for name in windows]]:
                done.result()

    consume(lines, step, out_dir, "visits")
    if not path_exists(spark, counts):
        return visits.per_site_window(spark.createDataFrame([], lines.schema), length)
    return spark.read.parquet(counts).drop("part")


def user_sessions(lines: DataFrame, out_dir: str, gap: str = visits.SESSION_GAP) -> DataFrame:
    """Sessions of each user's visits, which end after ``gap`` without one; returns all of them.

    ``<out_dir>/sessions`` has a folder per micro-batch with the sessions that
    were complete by then, ``<out_dir>/open_visits`` one with the visits of
    those still open, which is all that the next micro-batch needs.  The
    arrival clock rises, so a line from before the last open visit can only
    be a copy.  ``<out_dir>/open_sessions`` holds what was open when the input ended.
    """
    spark, done, open_visits = lines.sparkSession, f"{out_dir}/sessions", f"{out_dir}/open_visits"
    kept_for = duration_us(gap)

    def step(batch: DataFrame, number: int) -> None:
        rows = visits.parsed(batch, ["user_id", "received_at", "website"], F.col("n_fields") >= 5)
        latest = batch.agg(F.max("received_at")).first()[0]
        before = [n for n in batches(spark, open_visits) if n < number]
        if before:
            held = spark.read.parquet(f"{open_visits}/batch={max(before)}")
            clock = held.agg(F.max("clock")).first()[0]
            latest = max(filter(None, (latest, clock)), default=None)
            rows = rows.where(F.unix_micros("received_at") > F.unix_micros(F.lit(clock)) - kept_for) if clock else rows
            rows = rows.unionByName(held.where("seq is not null").drop("clock")).distinct()
        rows = visits.session_rows(rows, gap)
        ends = visits.sessions(rows)
        complete = F.unix_micros("session_end") + kept_for <= F.unix_micros(F.lit(latest))
        ends.where(complete).write.mode("overwrite").parquet(f"{done}/batch={number}")
        still = rows.join(ends.where(~complete).select("user_id", "session_start"), ["user_id", "session_start"], "left_semi").drop("session_start")
        # The clock is kept in a row of its own, as no session may be open.
        clock = spark.range(1).select(F.lit(latest).cast("timestamp").alias("clock"))
        still.unionByName(clock, allowMissingColumns=True).write.mode("overwrite").parquet(f"{open_visits}/batch={number}")

    consume(lines, step, out_dir, "sessions")
    ran = batches(spark, open_visits)
    if not ran:
        return visits.sessions(visits.session_rows(visits.parsed(spark.createDataFrame([], lines.schema), ["user_id", "received_at", "website"], F.lit(True))))
    held = spark.read.parquet(f"{open_visits}/batch={max(ran)}").where("seq is not null").drop("clock")
    visits.sessions(visits.session_rows(held, gap)).write.mode("overwrite").parquet(f"{out_dir}/open_sessions")
    return spark.read.parquet(done).drop("batch").unionByName(spark.read.parquet(f"{out_dir}/open_sessions"))


def wall_clock_visits(lines: DataFrame, out_dir: str, length: str = "10 seconds") -> DataFrame:
    """Non-US visits per website in tumbling windows of the machine clock at which they were first processed."""
    def report(landed: DataFrame) -> DataFrame:
        first = landed.groupBy("seq").agg(F.min("landed_at").alias("landed_at"))
        rows = visits.clicks(landed, ["website"]).join(first, "seq")
        return rows.groupBy(window_start("landed_at", length).alias("window_start"), "website").agg(F.count(F.lit(1)).alias("visits"))

    output = TextOutput("wall_clock_counts", tuple_text("website", "visits"), order=("window_start", "website"))
    return run_job(lines, report, [output], out_dir)


def event_time_windows(feed: DataFrame, report: Callable[..., tuple[DataFrame, DataFrame]], ts: str, length: str, lateness: str,
                       out_dir: str) -> DataFrame:
    """Windows of event time, each written once when the allowed delay has passed it; returns all windows.

    ``<out_dir>/windows`` has a folder per micro-batch with the windows that it
    completed, ``<out_dir>/open_windows`` those still open when the input ended,
    which a later run may complete, and ``<out_dir>/late`` the records beyond
    the allowed delay.  ``report`` takes records and the scan to use, which
    carries the latest time seen between runs.  A record that only arrives
    after its window was written counts in the returned rows alone.
    """
    spark, scan, path = feed.sparkSession, f"{out_dir}/scan", f"{out_dir}/windows"

    def windows() -> DataFrame:
        return report(spark.createDataFrame([], feed.schema), scan=StoredScan(scan, whole=True))[0]

    def complete(rows: DataFrame) -> Column:
        latest = spark.read.parquet(f"{scan}/rows").agg(F.max(F.unix_micros(ts))).first()[0] if path_exists(spark, f"{scan}/rows") else None
        if latest is None:
            return F.lit(False)
        return F.unix_micros("window_start") + duration_us(length) <= latest - duration_us(lateness)

    def step(batch: DataFrame, number: int) -> None:
        _, late = report(batch, scan=StoredScan(scan))
        _by_bucket(late, [F.col(c) for c in late.columns], ["seq"]).parquet(f"{out_dir}/late")
        rows = windows()
        done = rows.where(complete(rows))
        if path_exists(spark, path):
            # A replayed batch is written again, so only those before it count as written.
            last = spark.read.parquet(path).where(F.col("batch") < number).agg(F.max("window_start")).first()[0]
            done = done if last is None else done.where(F.col("window_start") > F.lit(last))
        done.withColumn("batch", F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)

    consume(feed, step, out_dir, "scan")
    windows().write.mode("overwrite").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    rows.where(~complete(rows)).write.mode("overwrite").parquet(f"{out_dir}/open_windows")
    return rows


# ---------------------------------------------------------------- entry points (spark, base_dir)
# Each runs to the end of the table's feed, in ``out_dir`` if given, which resumes an earlier run there.


def cab_stream_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    feed = stream_table(spark, base_dir, "cab_trips").select("seq", "pickup", "driver", "passengers")
    return cab_reports(feed, out_dir or new_run_dir(spark, "cab_stream_report"))


def cab_current_status(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return cab_status(stream_table(spark, base_dir, "cab_trips"), out_dir or new_run_dir(spark, "cab_current_status"))


def profit_rolling_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return sales_rolling(stream_table(spark, base_dir, "profit_records"), out_dir or new_run_dir(spark, "profit_rolling_report"))


def profit_running_reduce(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return sales_reduce(stream_table(spark, base_dir, "profit_records"), out_dir or new_run_dir(spark, "profit_running_reduce"))


def profit_projection(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return sales_projection(stream_table(spark, base_dir, "profit_records"), out_dir or new_run_dir(spark, "profit_projection"))


def people_running_name_count(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return name_counts(stream_table(spark, base_dir, "people_roster"), out_dir or new_run_dir(spark, "people_running_name_count"))


def series_block_sum_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return block_sums(stream_table(spark, base_dir, "series_readings"), out_dir or new_run_dir(spark, "series_block_sum_stream"))


def number_parity_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return parity(stream_table(spark, base_dir, "signed_numbers"), out_dir or new_run_dir(spark, "number_parity_split"))


def site_visit_stream_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return site_visits(stream_table(spark, base_dir, "site_visit_lines"), out_dir or new_run_dir(spark, "site_visit_stream_report"))


def visit_user_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    feed = stream_table(spark, base_dir, "site_visit_lines").select("seq", "received_at", "line")
    return user_sessions(feed, out_dir or new_run_dir(spark, "visit_user_sessions"))


def visits_wall_clock_window_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    feed = stream_table(spark, base_dir, "site_visit_lines")
    return wall_clock_visits(feed, out_dir or new_run_dir(spark, "visits_wall_clock_window_counts"))


def trips_event_time_window_passengers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    feed = stream_table(spark, base_dir, "cab_trips").select("seq", "reported_at", "pickup", "passengers")
    return event_time_windows(feed, cabs.hourly_pickup_passengers, "reported_at", "1 hour", "2 hours",
                              out_dir or new_run_dir(spark, "trips_event_time_window_passengers"))


def visits_event_time_window_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    feed = stream_table(spark, base_dir, "site_visit_lines").select("seq", "sent_at", "line")
    return event_time_windows(feed, visits.event_time_counts, "sent_at", "1 minute", "1 hour",
                              out_dir or new_run_dir(spark, "visits_event_time_window_counts"))
