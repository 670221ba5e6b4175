"""Cab status report jobs.

The ``cab_trips`` feed holds one raw eight-field trip record per status
report: cab id, plate, cab type, driver, ongoing flag, pickup zone,
destination zone, passenger count, plus the arrival position ``seq`` and the
cab's clock ``reported_at``.  A redelivered report repeats its ``seq`` with
identical fields and counts once.

Batch reports use ongoing trips (``ongoing`` equal to ``yes`` in any case,
untrimmed) with a readable passenger count (digits after trimming spaces).
Per-record reports follow the arrival order and read the ``'null'``
sentinel as zero passengers instead, ignoring the flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.fields import (
    digits_to_long,
    equals_ignore_case,
    half_up_2dp,
    passengers_or_zero,
    tuple_text,
    yes_flag,
)
from tallyflow.operators.aggregates import count_sum_mean, share_of_total, top_per_group
from tallyflow.operators.dedup import once_per_seq
from tallyflow.operators.distinct import running_distinct
from tallyflow.operators.running import (
    RunningCount,
    RunningMin,
    RunningPeakSum,
    RunningSum,
    Scan,
    running,
    with_previous,
)
from tallyflow.operators.windows import split_late, window_start
from tallyflow.session import new_run_dir
from tallyflow.sinks.text import write_lines
from tallyflow.sinks.validated import read_typed, write_validated
from tallyflow.sources.tables import TRIP_LAYOUT, read_table

TABLE = "cab_trips"


def trips_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


# ---------------------------------------------------------------- batch reports


def ongoing_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Ongoing reports with a readable passenger count, one per seq.

    Output columns: ``seq``, the requested columns and ``pax`` (BIGINT).
    The flag filter runs before the de-duplicating shuffle; copies share
    every field, so filtering first is equivalent and moves fewer rows.
    """
    kept = trips.where(equals_ignore_case("ongoing", "yes"))
    kept = once_per_seq(kept, [*columns, "passengers"])
    return kept.withColumn("pax", digits_to_long("passengers")).where(F.col("pax").isNotNull()).drop("passengers")


def passengers_by(ongoing: DataFrame, keys: list[str]) -> DataFrame:
    """Trips and passenger totals per key over ongoing trips with non-null keys."""
    rows = ongoing
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return count_sum_mean(rows, keys, "pax", count_name="trips", sum_name="passengers", mean_name="avg_passengers")


def top_destination(trips: DataFrame) -> DataFrame:
    """The destination with the most passengers on ongoing trips (ties: smallest name)."""
    totals = passengers_by(ongoing_trips(trips, "destination"), ["destination"])
    return top_per_group(totals, [], "passengers", "destination").select("destination", "passengers")


def passengers_by_destination(trips: DataFrame) -> DataFrame:
    """Every destination's ongoing trips and passengers."""
    return passengers_by(ongoing_trips(trips, "destination"), ["destination"]).select(
        "destination", "trips", "passengers"
    )


def avg_by_pickup(trips: DataFrame) -> DataFrame:
    """Mean passengers per ongoing trip for each pickup zone."""
    return passengers_by(ongoing_trips(trips, "pickup"), ["pickup"]).select("pickup", "avg_passengers")


def avg_by_driver(trips: DataFrame) -> DataFrame:
    """Mean passengers per ongoing trip for each driver name (cabs sharing a name merge)."""
    return passengers_by(ongoing_trips(trips, "driver"), ["driver"]).select("driver", "avg_passengers")


def route_totals(trips: DataFrame) -> DataFrame:
    """Ongoing trips and passengers per (pickup, destination) route."""
    return passengers_by(ongoing_trips(trips, "pickup", "destination"), ["pickup", "destination"]).select(
        "pickup", "destination", "trips", "passengers"
    )


def cab_type_share(trips: DataFrame) -> DataFrame:
    """Passengers per cab type and each type's share of all of them."""
    totals = passengers_by(ongoing_trips(trips, "cab_type"), ["cab_type"]).select("cab_type", "passengers")
    return share_of_total(totals, "passengers", "share")


def driver_summary(trips: DataFrame) -> DataFrame:
    """Per driver: reports, ongoing trips, passengers, mean passengers and distinct cabs."""
    rows = once_per_seq(trips.where(F.col("driver").isNotNull()), ["driver", "cab_id", "ongoing", "passengers"])
    pax = F.when(equals_ignore_case("ongoing", "yes"), digits_to_long("passengers"))
    rows = rows.withColumn("pax", pax)
    out = rows.groupBy("driver").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("pax").alias("trips"),
        F.coalesce(F.sum("pax"), F.lit(0).cast("bigint")).alias("passengers"),
        F.count_distinct("cab_id").alias("cabs"),
    )
    avg = F.when(F.col("trips") > 0, F.col("passengers") / F.col("trips"))
    return out.select("driver", "reports", "trips", "passengers", avg.alias("avg_passengers"), "cabs")


def idle_share(trips: DataFrame) -> DataFrame:
    """Per cab: status reports, idle reports (anything but ``yes``) and their share."""
    rows = once_per_seq(trips, ["cab_id", "ongoing"])
    idle = F.when(equals_ignore_case("ongoing", "yes"), 0).otherwise(1)
    out = rows.groupBy("cab_id").agg(F.count(F.lit(1)).alias("reports"), F.sum(idle).cast("bigint").alias("idle_reports"))
    return out.withColumn("idle_share", F.col("idle_reports") / F.col("reports"))


def normalized_pickup_totals(trips: DataFrame) -> DataFrame:
    """Ongoing trips and passengers per pickup zone after trimming spaces and folding case.

    ``Zone 5``, ``zone 5`` and ``Zone 5 `` become one zone; ``spellings``
    counts the raw variants merged into it, which shows how much traffic
    the dirty spellings split off in the exact-key reports.
    """
    rows = ongoing_trips(trips, "pickup").where(F.col("pickup").isNotNull())
    return rows.groupBy(F.lower(F.trim(F.col("pickup"))).alias("zone")).agg(
        F.count_distinct("pickup").alias("spellings"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("pax").alias("passengers"),
    )


def normalized_cab_type_share(trips: DataFrame) -> DataFrame:
    """Passengers per cab type after trimming spaces and folding case, with each type's share.

    ``Estate`` and ``ESTATE`` count as one type; ``spellings`` is the number of
    raw variants merged.  Shares add up to 1 (null when no passengers).
    """
    rows = ongoing_trips(trips, "cab_type").where(F.col("cab_type").isNotNull())
    totals = rows.groupBy(F.lower(F.trim(F.col("cab_type"))).alias("cab_type_key")).agg(
        F.count_distinct("cab_type").alias("spellings"), F.sum("pax").alias("passengers")
    )
    return share_of_total(totals, "passengers", "share")


TYPED_TRIP_COLUMNS = [
    "seq", "reported_at", "cab_id", "plate", "cab_type", "driver", "ongoing", "pickup", "destination", "passengers",
]
RAW_TRIP_FIELDS = ["ongoing", "pickup", "destination", "passengers"]


def _trip_validation(trips: DataFrame) -> tuple[DataFrame, list, Column]:
    """De-duplicated reports, their typed columns, and the readability test."""
    rows = once_per_seq(trips, [c for c in trips.columns if c != "seq"])
    text = F.trim(F.col("passengers"))
    is_sentinel = F.col("passengers").isNull() | (F.lower(text) == "'null'")
    pax = digits_to_long("passengers", "int")
    readable = is_sentinel | pax.isNotNull()

    def zone(c: str):
        return F.when(F.lower(F.col(c)) == "'null'", F.lit(None).cast("string")).otherwise(F.col(c))

    typed = [
        F.col("seq"), F.col("reported_at"), F.col("cab_id"), F.col("plate"), F.col("cab_type"), F.col("driver"),
        yes_flag("ongoing").alias("ongoing"), zone("pickup").alias("pickup"),
        zone("destination").alias("destination"),
        F.when(is_sentinel, F.lit(None).cast("int")).otherwise(pax).alias("passengers"),
    ]
    return rows, typed, readable


def typed_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate raw reports into (typed trips, quarantined records with a reason).

    passengers: digits after trimming spaces, or null for the ``'null'``
    sentinel (any case) and real nulls; any other text sends the record to
    quarantine.  ``ongoing`` becomes a boolean (null when neither yes nor
    no); zone sentinels become null.
    """
    rows, typed, readable = _trip_validation(trips)
    bad = rows.where(~readable).withColumn("reason", F.lit("unreadable passengers"))
    return rows.where(readable).select(*typed), bad


# ---------------------------------------------------------------- per-record reports


def _zone_rows(trips: DataFrame, zone: str) -> DataFrame:
    """``seq``, zone and per-record passenger count ``pax`` of reports with a real zone (no lower-case ``null`` in it).

    Redelivered copies are still there; the running scan collapses them.
    """
    rows = trips.where(F.col(zone).isNotNull() & ~F.col(zone).contains("null"))
    return rows.select("seq", zone, passengers_or_zero("passengers").alias("pax")).where(F.col("pax").isNotNull())


def running_peak_by_pickup(trips: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """For each report, the highest running passenger total its pickup has reached so far."""
    rows = _zone_rows(trips, "pickup")
    out = running(rows, ["pickup"], "seq", [RunningPeakSum("peak_total", "pax")], copies=True, **_bw(bucket_width))
    return out.select("seq", "pickup", "peak_total")


def running_avg_by_pickup(trips: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """For each report, its pickup's running mean passengers per report."""
    rows = _zone_rows(trips, "pickup")
    out = running(rows, ["pickup"], "seq", [RunningSum("s", "pax"), RunningCount("n")], copies=True, **_bw(bucket_width))
    return out.select("seq", "pickup", (F.col("s") / F.col("n")).alias("running_avg"))


def running_avg_by_driver(trips: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """For each report with passengers, the driver's running mean as two-decimal text."""
    rows = trips.select("seq", "driver", passengers_or_zero("passengers").alias("pax")).where(F.col("driver").isNotNull() & (F.col("pax") > 0))
    out = running(rows, ["driver"], "seq", [RunningSum("s", "pax"), RunningCount("n")], copies=True, **_bw(bucket_width))
    return out.select("seq", "driver", half_up_2dp("s", "n").alias("running_avg"))


def current_status(trips: DataFrame) -> DataFrame:
    """The latest report of every cab by report time, then by ``seq``; reports without a time are left out."""
    columns = ["cab_id", "seq", "reported_at", *[name for name, _ in TRIP_LAYOUT if name != "cab_id"]]
    newest = F.max_by(F.struct(*columns), F.struct("reported_at", "seq")).alias("r")
    return trips.where(F.col("reported_at").isNotNull()).groupBy("cab_id").agg(newest).select(*[F.col(f"r.{c}").alias(c) for c in columns])


def idle_waits(trips: DataFrame) -> DataFrame:
    """Per zone where cabs dropped passengers, how long they then stood idle before their next trip.

    A wait is an unbroken run of idle reports of one cab between two ongoing
    ones, from its first idle report to the trip that ends it.
    """
    rows = once_per_seq(trips.where(F.col("reported_at").isNotNull()), ["cab_id", "reported_at", "ongoing", "destination"])
    busy = F.coalesce(equals_ignore_case("ongoing", "yes"), F.lit(False))
    rows = with_previous(rows.withColumn("busy", busy).drop("ongoing"), ["cab_id"], "reported_at", "seq", ["busy", "destination"])
    # Only the reports at which a cab changes its status matter; a trip's predecessor among them is where its wait began.
    changes = rows.where(F.col("busy") != F.col("previous.busy")).select("cab_id", "reported_at", "seq", "busy", F.col("previous.destination").alias("zone"))
    waits = with_previous(changes, ["cab_id"], "reported_at", "seq", ["zone"], "began").where("busy and began.zone is not null")
    length = F.unix_micros("reported_at") - F.unix_micros("began.reported_at")
    return waits.groupBy(F.col("began.zone").alias("destination")).agg(
        F.count(F.lit(1)).alias("waits"), (F.sum(length) / F.count(F.lit(1)) / 1e6).alias("avg_wait_seconds"), (F.max(length) / 1e6).alias("longest_wait_seconds"))


def running_reports(trips: DataFrame, bucket_width: int | None = None, scan: Scan = running) -> DataFrame:
    """Pickup peaks, pickup means and driver means after each report, from one scan.

    Every report counts for its pickup, if that is a real zone, and for its
    driver, if it carried passengers.  Returns ``report, seq, group_key,
    value`` with the running ``total`` and ``count`` behind it.
    """
    rows = trips.withColumn("pax", passengers_or_zero("passengers"))
    keys = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("group_key")) for k in ("pickup", "driver")])
    rows = rows.where(F.col("pax").isNotNull()).select("seq", "pax", F.inline(keys))
    rows = rows.where(((F.col("kind") == "pickup") & ~F.col("group_key").contains("null")) | ((F.col("kind") == "driver") & (F.col("pax") > 0)))
    aggs = [RunningSum("sum", "pax"), RunningCount("count"), RunningPeakSum("peak", "pax")]
    out = scan(rows.where(F.col("group_key").isNotNull()), ["kind", "group_key"], "seq", aggs, copies=True, **_bw(bucket_width))
    report = lambda name, total, value: F.struct(F.lit(name).alias("report"), F.col(total).alias("total"), value.cast("double").alias("value"))
    mean = F.col("sum") / F.col("count")
    reports = F.when(F.col("kind") == "pickup", F.array(report("pickup_peak", "peak", F.col("peak")), report("pickup_avg", "sum", mean)))
    return (out.select("seq", "group_key", "count", F.inline(reports.otherwise(F.array(report("driver_avg", "sum", mean)))))
            .select("report", "seq", "group_key", "value", "total", "count"))


def running_top_destination(trips: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """After each report, the destination leading in passengers so far and its total.

    Totals never fall (counts are non-negative), so the leader after a row
    is the best (total, destination) pair seen at any earlier-or-equal row:
    a running per-destination sum followed by a running minimum of
    ``(-total, destination)`` over the whole feed.
    """
    rows = _zone_rows(trips, "destination")
    totals = running(rows, ["destination"], "seq", [RunningSum("t", "pax")], copies=True, **_bw(bucket_width))
    best = F.struct((-F.col("t")).alias("neg"), F.col("destination").alias("d"))
    lead = running(totals, [], "seq", [RunningMin("lead", best)], **_bw(bucket_width))
    return lead.select("seq", F.col("lead.d").alias("destination"), (-F.col("lead.neg")).alias("total"))


def running_distinct_pickups(trips: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """For each report, how many different pickups its driver has served so far."""
    rows = once_per_seq(
        trips.where(F.col("driver").isNotNull() & F.col("pickup").isNotNull() & ~F.col("pickup").contains("null")),
        ["driver", "pickup"],
    )
    out = running_distinct(rows, ["driver"], "seq", "pickup", "distinct_pickups", **_bw(bucket_width))
    return out.select("seq", "driver", "distinct_pickups")


def hourly_pickup_passengers(
    trips: DataFrame, lateness: str = "2 hours", bucket_width: int | None = None, scan: Scan = running
) -> tuple[DataFrame, DataFrame]:
    """Hourly (by report time) trips and passengers per pickup, and the late reports set aside.

    A report is late when its ``reported_at`` is more than ``lateness``
    before the latest ``reported_at`` of any earlier report.
    """
    rows = once_per_seq(trips, ["reported_at", "pickup", "passengers"])
    on_time, late = split_late(rows, "seq", "reported_at", lateness, scan=scan, **_bw(bucket_width))
    used = on_time.where(F.col("pickup").isNotNull() & ~F.col("pickup").contains("null"))
    used = used.withColumn("pax", passengers_or_zero("passengers")).where(F.col("pax").isNotNull())
    windows = (
        used.withColumn("window_start", window_start("reported_at", "1 hour"))
        .groupBy("window_start", "pickup")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("pax").alias("passengers"))
    )
    return windows, late.select("seq", "reported_at", "pickup", "passengers")


def _bw(bucket_width: int | None) -> dict:
    return {} if bucket_width is None else {"bucket_width": bucket_width}


# ---------------------------------------------------------------- whole jobs


def batch_report(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """The whole batch cab job: top destination and mean passengers per pickup and per driver.

    The trip records are read once: every ongoing trip is fanned out to its
    three report keys and one aggregation (combined map-side) yields all
    three reports.  The top destination is chosen with a minimum over
    ``(-total, destination)`` per report, so no report is sorted.  The small
    result is written once below ``out_dir``; each report then goes to its
    own folder (``out_dir/reports/report=<name>``) as one file of
    ``(key,value)`` lines.  Returns ``report, group_key, value``.
    """
    ongoing = ongoing_trips(trips, "pickup", "destination", "driver")
    keyed = ongoing.select(
        F.explode(F.array(
            F.struct(F.lit("top_destination").alias("report"), F.col("destination").alias("group_key")),
            F.struct(F.lit("avg_by_pickup").alias("report"), F.col("pickup").alias("group_key")),
            F.struct(F.lit("avg_by_driver").alias("report"), F.col("driver").alias("group_key")),
        )).alias("r"),
        "pax",
    ).select("r.report", "r.group_key", "pax").where(F.col("group_key").isNotNull())
    totals = keyed.groupBy("report", "group_key").agg(F.sum("pax").alias("total"), F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("total")).alias("neg"), F.col("group_key").alias("k"))).over(
        Window.partitionBy("report"))
    is_top = F.col("report") == "top_destination"
    chosen = totals.withColumn("__best", best).where(~is_top | (F.col("__best.k") == F.col("group_key")))
    value = F.when(is_top, F.col("total").cast("double")).otherwise(F.col("total") / F.col("n"))
    rows_path = f"{out_dir}/report_rows"
    chosen.select("report", "group_key", value.alias("value"), "total").write.mode("overwrite").parquet(rows_path)

    reports = spark.read.parquet(rows_path)
    line = F.when(F.col("report") == "top_destination", tuple_text("group_key", "total")).otherwise(
        tuple_text("group_key", "value"))
    (reports.select("report", "group_key", line.alias("value"))
     .repartition("report").sortWithinPartitions("report", "group_key")
     .select("report", "value").write.mode("overwrite").partitionBy("report").text(f"{out_dir}/reports"))
    return reports.select("report", "group_key", "value")


def ingest(trips: DataFrame, out_dir: str) -> DataFrame:
    """Write typed trips and quarantined records in one pass below ``out_dir``; return the typed rows.

    ``out_dir/records`` is one table partitioned by ``status``: ``typed`` rows
    with the typed columns, ``quarantined`` rows with their raw fields and a
    reason.  It is replaced as a whole, so a re-run or a restart after a
    failure writes every seq exactly once.
    """
    rows, typed, readable = _trip_validation(trips)
    path = f"{out_dir}/records"
    write_validated(rows, typed, RAW_TRIP_FIELDS, readable, "unreadable passengers", path)
    return read_typed(trips.sparkSession, path, TYPED_TRIP_COLUMNS)


# ---------------------------------------------------------------- entry points (spark, base_dir)


def trips_top_destination(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The top destination, also written as one ``(destination,passengers)`` line in one file of ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "trips_top_destination")
    top_destination(trips_table(spark, base_dir)).write.mode("overwrite").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    write_lines(rows, f"{out_dir}/top_destination", tuple_text("destination", "passengers"), single_file=True)
    return rows


def trips_avg_by_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_by_pickup(trips_table(spark, base_dir))


def trips_avg_by_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_by_driver(trips_table(spark, base_dir))


def trips_passengers_by_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    return passengers_by_destination(trips_table(spark, base_dir))


def route_passenger_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_totals(trips_table(spark, base_dir))


def cab_type_passenger_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return cab_type_share(trips_table(spark, base_dir))


def driver_trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_summary(trips_table(spark, base_dir))


def cab_idle_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return idle_share(trips_table(spark, base_dir))


def cab_idle_waits_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    return idle_waits(trips_table(spark, base_dir))


def pickup_zone_normalized_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalized_pickup_totals(trips_table(spark, base_dir))


def cab_type_normalized_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalized_cab_type_share(trips_table(spark, base_dir))


def trip_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest(trips_table(spark, base_dir), new_run_dir(spark, "trip_lines_ingest"))


def cab_batch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_report(spark, trips_table(spark, base_dir), new_run_dir(spark, "cab_batch_report"))


def trips_running_peak_by_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_peak_by_pickup(trips_table(spark, base_dir))


def trips_running_avg_by_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_avg_by_pickup(trips_table(spark, base_dir))


def trips_running_avg_by_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_avg_by_driver(trips_table(spark, base_dir))


def trips_running_top_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_top_destination(trips_table(spark, base_dir))


def trips_running_distinct_pickups_by_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_distinct_pickups(trips_table(spark, base_dir))


def trips_event_time_window_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    windows, _late = hourly_pickup_passengers(trips_table(spark, base_dir))
    return windows


# ---------------------------------------------------------------- the same reports in SQL
# Plain SQL statements of the same reports over a table named cab_trips,
# used by the tests to check the DataFrame plans on real data.

_DEDUP = "SELECT DISTINCT * FROM cab_trips"
_PAX_DIGITS = "CASE WHEN regexp_matches(trim(passengers), '^[0-9]+$') THEN TRY_CAST(trim(passengers) AS BIGINT) END"
_PAX_OR_ZERO = (
    "CASE WHEN lower(trim(passengers)) = '''null''' THEN 0 "
    "WHEN regexp_matches(trim(passengers), '^[0-9]+$') THEN TRY_CAST(trim(passengers) AS BIGINT) END"
)
_ONGOING = f"""
WITH t AS ({_DEDUP}),
o AS (SELECT *, {_PAX_DIGITS} AS pax FROM t WHERE lower(ongoing) = 'yes')
"""
_RUN = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

TOP_DESTINATION_SQL = _ONGOING + """
SELECT destination, CAST(sum(pax) AS BIGINT) AS passengers FROM o
WHERE pax IS NOT NULL AND destination IS NOT NULL
GROUP BY destination ORDER BY passengers DESC, destination LIMIT 1
"""

PASSENGERS_BY_DESTINATION_SQL = _ONGOING + """
SELECT destination, count(*) AS trips, CAST(sum(pax) AS BIGINT) AS passengers FROM o
WHERE pax IS NOT NULL AND destination IS NOT NULL GROUP BY destination
"""

AVG_BY_PICKUP_SQL = _ONGOING + """
SELECT pickup, sum(pax) / count(*) AS avg_passengers FROM o
WHERE pax IS NOT NULL AND pickup IS NOT NULL GROUP BY pickup
"""

AVG_BY_DRIVER_SQL = _ONGOING + """
SELECT driver, sum(pax) / count(*) AS avg_passengers FROM o
WHERE pax IS NOT NULL AND driver IS NOT NULL GROUP BY driver
"""

ROUTE_TOTALS_SQL = _ONGOING + """
SELECT pickup, destination, count(*) AS trips, CAST(sum(pax) AS BIGINT) AS passengers FROM o
WHERE pax IS NOT NULL AND pickup IS NOT NULL AND destination IS NOT NULL GROUP BY pickup, destination
"""

CAB_TYPE_SHARE_SQL = _ONGOING + """,
g AS (SELECT cab_type, CAST(sum(pax) AS BIGINT) AS passengers FROM o
      WHERE pax IS NOT NULL AND cab_type IS NOT NULL GROUP BY cab_type)
SELECT cab_type, passengers,
       CASE WHEN sum(passengers) OVER () <> 0 THEN passengers / sum(passengers) OVER () END AS share
FROM g
"""

DRIVER_SUMMARY_SQL = f"""
WITH t AS ({_DEDUP}),
d AS (SELECT driver, cab_id, CASE WHEN lower(ongoing) = 'yes' THEN {_PAX_DIGITS} END AS pax
      FROM t WHERE driver IS NOT NULL)
SELECT driver, count(*) AS reports, count(pax) AS trips, CAST(coalesce(sum(pax), 0) AS BIGINT) AS passengers,
       CASE WHEN count(pax) > 0 THEN sum(pax) / count(pax) END AS avg_passengers,
       count(DISTINCT cab_id) AS cabs
FROM d GROUP BY driver
"""

IDLE_SHARE_SQL = f"""
WITH t AS ({_DEDUP})
SELECT cab_id, count(*) AS reports,
       CAST(sum(CASE WHEN lower(ongoing) = 'yes' THEN 0 ELSE 1 END) AS BIGINT) AS idle_reports,
       sum(CASE WHEN lower(ongoing) = 'yes' THEN 0 ELSE 1 END) / count(*) AS idle_share
FROM t GROUP BY cab_id
"""

BATCH_REPORT_SQL = _ONGOING + """,
u AS (SELECT * FROM o WHERE pax IS NOT NULL)
(SELECT 'top_destination' AS report, destination AS group_key, CAST(sum(pax) AS DOUBLE) AS value FROM u
 WHERE destination IS NOT NULL GROUP BY destination ORDER BY sum(pax) DESC, destination LIMIT 1)
UNION ALL
SELECT 'avg_by_pickup', pickup, sum(pax) / count(*) FROM u WHERE pickup IS NOT NULL GROUP BY pickup
UNION ALL
SELECT 'avg_by_driver', driver, sum(pax) / count(*) FROM u WHERE driver IS NOT NULL GROUP BY driver
"""

TYPED_TRIPS_SQL = f"""
WITH t AS ({_DEDUP})
SELECT seq, reported_at, cab_id, plate, cab_type, driver,
       CASE WHEN lower(ongoing) = 'yes' THEN true WHEN lower(ongoing) = 'no' THEN false END AS ongoing,
       CASE WHEN lower(pickup) = '''null''' THEN NULL ELSE pickup END AS pickup,
       CASE WHEN lower(destination) = '''null''' THEN NULL ELSE destination END AS destination,
       CASE WHEN passengers IS NULL OR lower(trim(passengers)) = '''null''' THEN NULL
            ELSE TRY_CAST(trim(passengers) AS INTEGER) END AS passengers
FROM t
WHERE passengers IS NULL OR lower(trim(passengers)) = '''null'''
   OR (regexp_matches(trim(passengers), '^[0-9]+$') AND TRY_CAST(trim(passengers) AS INTEGER) IS NOT NULL)
"""

_ZONE_ROWS = """
WITH t AS (SELECT DISTINCT seq, {zone}, passengers FROM cab_trips),
u AS (SELECT seq, {zone}, """ + _PAX_OR_ZERO + """ AS pax FROM t
      WHERE {zone} IS NOT NULL AND NOT contains({zone}, 'null'))
"""

RUNNING_PEAK_BY_PICKUP_SQL = _ZONE_ROWS.format(zone="pickup") + f""",
v AS (SELECT seq, pickup, sum(pax) OVER (PARTITION BY pickup ORDER BY seq {_RUN}) AS rs
      FROM u WHERE pax IS NOT NULL)
SELECT seq, pickup, CAST(max(rs) OVER (PARTITION BY pickup ORDER BY seq {_RUN}) AS BIGINT) AS peak_total FROM v
"""

RUNNING_AVG_BY_PICKUP_SQL = _ZONE_ROWS.format(zone="pickup") + f"""
SELECT seq, pickup, sum(pax) OVER w / count(*) OVER w AS running_avg
FROM u WHERE pax IS NOT NULL
WINDOW w AS (PARTITION BY pickup ORDER BY seq {_RUN})
"""

RUNNING_AVG_BY_DRIVER_SQL = f"""
WITH t AS (SELECT DISTINCT seq, driver, passengers FROM cab_trips),
u AS (SELECT seq, driver, {_PAX_OR_ZERO} AS pax FROM t WHERE driver IS NOT NULL),
v AS (SELECT seq, driver, sum(pax) OVER w AS s, count(*) OVER w AS n FROM u WHERE pax > 0
      WINDOW w AS (PARTITION BY driver ORDER BY seq {_RUN})),
c AS (SELECT seq, driver, CAST((200 * s + n) // (2 * n) AS BIGINT) AS h FROM v)
SELECT seq, driver, printf('%d.%02d', h // 100, h % 100) AS running_avg FROM c
"""

RUNNING_TOP_DESTINATION_SQL = _ZONE_ROWS.format(zone="destination") + f""",
v AS (SELECT seq, destination, sum(pax) OVER (PARTITION BY destination ORDER BY seq {_RUN}) AS t
      FROM u WHERE pax IS NOT NULL),
w AS (SELECT seq, min({{'neg': -t, 'd': destination}}) OVER (ORDER BY seq {_RUN}) AS lead FROM v)
SELECT seq, lead.d AS destination, CAST(-lead.neg AS BIGINT) AS total FROM w
"""

RUNNING_DISTINCT_PICKUPS_SQL = f"""
WITH t AS (SELECT DISTINCT seq, driver, pickup FROM cab_trips
           WHERE driver IS NOT NULL AND pickup IS NOT NULL AND NOT contains(pickup, 'null')),
f AS (SELECT seq, driver, CASE WHEN row_number() OVER (PARTITION BY driver, pickup ORDER BY seq) = 1
                               THEN 1 ELSE 0 END AS first FROM t)
SELECT seq, driver, sum(first) OVER (PARTITION BY driver ORDER BY seq {_RUN}) AS distinct_pickups FROM f
"""

HOURLY_PICKUP_PASSENGERS_SQL = f"""
WITH t AS (SELECT DISTINCT seq, reported_at, pickup, passengers FROM cab_trips),
h AS (SELECT *, max(reported_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM t),
k AS (SELECT * FROM h WHERE reported_at IS NOT NULL
      AND NOT coalesce(reported_at < high - INTERVAL 2 HOUR, false)
      AND pickup IS NOT NULL AND NOT contains(pickup, 'null')),
u AS (SELECT time_bucket(INTERVAL 1 HOUR, reported_at) AS window_start, pickup, {_PAX_OR_ZERO} AS pax FROM k)
SELECT window_start, pickup, count(*) AS trips, CAST(sum(pax) AS BIGINT) AS passengers
FROM u WHERE pax IS NOT NULL GROUP BY window_start, pickup
"""

STREAM_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT seq, pickup, driver, passengers FROM cab_trips),
u AS (SELECT seq, pickup, driver, {_PAX_OR_ZERO} AS pax FROM t),
p AS (SELECT seq, pickup, sum(pax) OVER w AS rs, count(*) OVER w AS n FROM u
      WHERE pax IS NOT NULL AND pickup IS NOT NULL AND NOT contains(pickup, 'null')
      WINDOW w AS (PARTITION BY pickup ORDER BY seq {_RUN}))
SELECT 'pickup_peak' AS report, seq, pickup AS group_key,
       CAST(max(rs) OVER (PARTITION BY pickup ORDER BY seq {_RUN}) AS DOUBLE) AS value FROM p
UNION ALL
SELECT 'pickup_avg', seq, pickup, rs / n FROM p
UNION ALL
SELECT 'driver_avg', seq, driver, sum(pax) OVER w / count(*) OVER w FROM u
WHERE pax > 0 AND driver IS NOT NULL WINDOW w AS (PARTITION BY driver ORDER BY seq {_RUN})
"""

NORMALIZED_PICKUP_TOTALS_SQL = _ONGOING + """
SELECT lower(trim(pickup)) AS zone, count(DISTINCT pickup) AS spellings, count(*) AS trips,
       CAST(sum(pax) AS BIGINT) AS passengers
FROM o WHERE pax IS NOT NULL AND pickup IS NOT NULL GROUP BY 1
"""

NORMALIZED_CAB_TYPE_SHARE_SQL = _ONGOING + """,
g AS (SELECT lower(trim(cab_type)) AS cab_type_key, count(DISTINCT cab_type) AS spellings,
             CAST(sum(pax) AS BIGINT) AS passengers
      FROM o WHERE pax IS NOT NULL AND cab_type IS NOT NULL GROUP BY 1)
SELECT cab_type_key, spellings, passengers,
       CASE WHEN sum(passengers) OVER () <> 0 THEN passengers / sum(passengers) OVER () END AS share
FROM g
"""

IDLE_WAITS_SQL = """
WITH t AS (SELECT DISTINCT seq, cab_id, reported_at, destination, coalesce(lower(ongoing) = 'yes', false) AS busy
           FROM cab_trips WHERE reported_at IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN busy THEN 1 ELSE 0 END) OVER (PARTITION BY cab_id ORDER BY reported_at, seq) AS trip FROM t),
idle AS (SELECT cab_id, trip, min(reported_at) AS began FROM r WHERE NOT busy GROUP BY cab_id, trip),
w AS (SELECT a.destination, epoch_us(b.reported_at) - epoch_us(i.began) AS us
      FROM idle i JOIN r a ON a.cab_id = i.cab_id AND a.trip = i.trip AND a.busy
      JOIN r b ON b.cab_id = i.cab_id AND b.trip = i.trip + 1 AND b.busy)
SELECT destination, count(*) AS waits, CAST(sum(us) AS BIGINT) / count(*) / 1e6 AS avg_wait_seconds, max(us) / 1e6 AS longest_wait_seconds
FROM w WHERE destination IS NOT NULL GROUP BY destination
"""
