"""Site visit jobs over ``site_visit_lines``.

Each row is one raw tracker line ``user_id,network,ip,country,website,
time_spent`` with its arrival position ``seq``, arrival clock
``received_at`` and client clock ``sent_at``.  A redelivered line repeats
its seq and counts once.  Lines are split at every comma with trailing
empty fields dropped and no trimming; fields are compared exactly, so the
country filter drops only ``US`` and keeps ``us``, `` US`` and ``USA``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.fields import comma_fields, field, int_div, signed_int
from tallyflow.operators.aggregates import top_per_group
from tallyflow.operators.dedup import once_per_seq
from tallyflow.operators.distinct import running_distinct
from tallyflow.operators.running import RunningAgg, RunningMax, Scan, running, with_previous
from tallyflow.operators.windows import duration_us, outer_window_extreme, split_late, window_start
from tallyflow.session import new_run_dir
from tallyflow.sinks.validated import read_typed, write_validated
from tallyflow.sources.tables import read_table

# Window length the click job uses, and the default outer window for the
# per-site maxima and minima (equal lengths repeat the inner counts).
CLICK_WINDOW = "5 milliseconds"
EXCLUDED_COUNTRY = "US"
SESSION_GAP = "30 minutes"
FIELD_NAMES = ["user_id", "network", "ip", "country", "website", "time_spent"]

def lines_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_visit_lines")


def with_fields(lines: DataFrame) -> DataFrame:
    """The rows with the fields of their line and the number of fields, ``n_fields``.

    ``time_spent`` is field 6 read as an integer (optional minus, digits
    only), null when missing or unreadable.
    """
    parts = comma_fields("line")
    cols = {name: field(parts, i + 1) for i, name in enumerate(FIELD_NAMES[:5])}
    cols["time_spent"] = signed_int(field(parts, 6), "int")
    cols["n_fields"] = F.size(parts)
    return lines.withColumns(cols)


def parsed(lines: DataFrame, columns: Sequence[str], where: Column) -> DataFrame:
    """One row per seq with the named columns and fields, of the lines that ``where`` selects.

    Copies of a line are equal in all columns, so lines are read and filtered
    first and only ``columns`` travel through the de-duplicating shuffle.
    """
    return once_per_seq(with_fields(lines).where(where), columns)


def has_time() -> Column:
    """Whether a line has a readable time spent."""
    return (F.col("n_fields") >= 6) & F.col("time_spent").isNotNull()


def clicks(lines: DataFrame, columns: Sequence[str], us_only: bool = False, timed: bool = False) -> DataFrame:
    """Lines with at least five fields whose country is not (or, with ``us_only``, is) ``US``.

    ``timed`` leaves only those with a readable time spent.
    """
    is_us = F.col("country") == EXCLUDED_COUNTRY
    where = (F.col("n_fields") >= 5) & (is_us if us_only else ~is_us)
    return parsed(lines, columns, where & has_time() if timed else where)


# ---------------------------------------------------------------- windowed reports


def per_site_window(lines: DataFrame, length=CLICK_WINDOW, us_only: bool = False) -> DataFrame:
    """Visits per tumbling window of arrival time and website."""
    rows = clicks(lines, ["received_at", "website"], us_only).withColumn("window_start", window_start("received_at", length))
    return rows.groupBy("window_start", "website").agg(F.count(F.lit(1)).alias("visits"))


def site_window_extreme(lines: DataFrame, largest: bool, length=CLICK_WINDOW, outer=None) -> DataFrame:
    """Per outer window and website, the highest (or lowest) inner-window visit count."""
    inner = per_site_window(lines, length)
    name = "max_visits" if largest else "min_visits"
    return outer_window_extreme(inner, "window_start", outer or length, ["website"], "visits", largest, name)


def busiest_inner_window(lines: DataFrame, length="1 hour", outer="1 day") -> DataFrame:
    """Per outer window and website, the visits of its busiest inner window and when that began, the earliest on ties."""
    inner = per_site_window(lines, length).withColumn("outer_start", window_start("window_start", outer))
    best = F.min(F.struct((-F.col("visits")).alias("less"), "window_start")).alias("best")
    return inner.groupBy("outer_start", "website").agg(best).select(
        "outer_start", "website", (-F.col("best.less")).alias("max_visits"), F.col("best.window_start").alias("busiest_start"))


def window_leader(lines: DataFrame, largest: bool, length=CLICK_WINDOW) -> DataFrame:
    """Per window, the most (or least) visited website; ties go to the smallest name."""
    counts = per_site_window(lines, length)
    return top_per_group(counts, ["window_start"], "visits", "website", largest=largest).select(
        "window_start", "website", "visits"
    )


def avg_time_window(lines: DataFrame, length=CLICK_WINDOW) -> DataFrame:
    """Mean readable time spent per window and website, truncated toward zero."""
    rows = clicks(lines, ["received_at", "website", "time_spent"], timed=True)
    rows = rows.withColumn("window_start", window_start("received_at", length))
    sums = rows.groupBy("window_start", "website").agg(
        F.sum(F.col("time_spent").cast("bigint")).alias("t"), F.count(F.lit(1)).alias("n")
    )
    return sums.select("window_start", "website", int_div("t", "n").alias("avg_time"))


def country_window_counts(lines: DataFrame, length=CLICK_WINDOW) -> DataFrame:
    """Visits per window and country code, every code kept as written."""
    rows = parsed(lines, ["received_at", "country"], F.col("n_fields") >= 4)
    rows = rows.withColumn("window_start", window_start("received_at", length))
    return rows.groupBy("window_start", "country").agg(F.count(F.lit(1)).alias("visits"))


def window_distinct_users(lines: DataFrame, length=CLICK_WINDOW) -> DataFrame:
    """Exact distinct users per window and website."""
    rows = clicks(lines, ["received_at", "website", "user_id"]).withColumn("window_start", window_start("received_at", length))
    return rows.groupBy("window_start", "website").agg(F.count_distinct("user_id").alias("users"))


def window_distinct_users_approx(lines: DataFrame, length=CLICK_WINDOW, lg_k: int = 12) -> DataFrame:
    """Estimated distinct users per window and website.

    Each group keeps one HyperLogLog sketch: exact lists while small, at
    most ``2^lg_k`` registers when large (relative error about
    ``1.04 / sqrt(2^lg_k)``, 1.6% at the default).  Sketches merge map-side,
    so a busy site never gathers its users in one place.
    """
    rows = clicks(lines, ["received_at", "website", "user_id"]).withColumn("window_start", window_start("received_at", length))
    est = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k))
    return rows.groupBy("window_start", "website").agg(F.greatest(est, F.lit(1)).alias("users_estimate"))


def event_time_counts(lines: DataFrame, lateness="1 hour", length="1 minute", bucket_width=None, scan: Scan = running):
    """Visits per one-minute window of client time and website, and the late lines set aside.

    A line is late when its ``sent_at`` is more than ``lateness`` before the
    latest ``sent_at`` of any earlier line.
    """
    rows = once_per_seq(lines, ["sent_at", "line"])
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    on_time, late = split_late(rows, "seq", "sent_at", lateness, scan=scan, **kw)
    parts = comma_fields("line")
    kept = on_time.where((F.size(parts) >= 5) & (field(parts, 4) != EXCLUDED_COUNTRY))
    counts = (
        kept.select(window_start("sent_at", length).alias("window_start"), field(parts, 5).alias("website"))
        .groupBy("window_start", "website")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    return counts, late.select("seq", "sent_at", "line")


def wall_clock_counts(lines: DataFrame, length="10 seconds") -> DataFrame:
    """Non-US visits per website in tumbling windows of the machine clock at processing time.

    In a batch run every row is processed at the same instant, so all rows
    share one window; the streaming form gives each micro-batch its clock.
    """
    rows = clicks(lines, ["website"]).withColumn("window_start", window_start(F.current_timestamp(), length))
    return rows.groupBy("window_start", "website").agg(F.count(F.lit(1)).alias("visits"))


# ---------------------------------------------------------------- whole-feed and per-visit reports


def site_time_totals(lines: DataFrame) -> DataFrame:
    """Per website: visits with a readable time, total time and truncated mean time."""
    rows = parsed(lines, ["website", "time_spent"], has_time())
    sums = rows.groupBy("website").agg(
        F.count(F.lit(1)).alias("visits"), F.sum(F.col("time_spent").cast("bigint")).alias("total_time")
    )
    return sums.withColumn("avg_time", int_div("total_time", "visits"))


def running_distinct_lines(lines: DataFrame, bucket_width=None, count=running_distinct) -> DataFrame:
    """For every non-US visit, distinct whole lines its website has received so far, as ``count`` finds them."""
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    rows = clicks(lines, ["website", "line"])
    return count(rows, ["website"], "seq", "line", "distinct_lines", **kw).select(
        "seq", "website", "distinct_lines"
    )


def running_distinct_users(lines: DataFrame, bucket_width=None) -> DataFrame:
    """For every non-US visit, distinct users its website has seen so far."""
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    rows = clicks(lines, ["website", "user_id"])
    return running_distinct(rows, ["website"], "seq", "user_id", "distinct_users", **kw).select(
        "seq", "website", "distinct_users"
    )


class RunningSketch(RunningAgg):
    """Running distinct-count estimate from mergeable HyperLogLog sketches.

    Every row, bucket and prefix holds one sketch of at most ``2^lg_k``
    registers, whatever the number of distinct values.
    """

    def __init__(self, name: str, value: str, lg_k: int = 12):
        self.name = name
        self.value = value
        self.lg_k = lg_k

    def in_bucket(self, frame):
        return [{self._c("run"): F.hll_sketch_agg(F.col(self.value), self.lg_k).over(frame)}]

    def summary(self):
        return {self._c("tot"): F.hll_sketch_agg(F.col(self.value), self.lg_k)}

    def prefix(self, before):
        return [{self._c("pre"): F.hll_union_agg(F.col(self._c("tot"))).over(before)}]

    def result(self):
        pre, run = F.col(self._c("pre")), F.col(self._c("run"))
        merged = F.when(pre.isNull(), run).otherwise(F.hll_union(pre, run))
        return F.greatest(F.hll_sketch_estimate(merged), F.lit(1))


def running_distinct_users_approx(lines: DataFrame, lg_k: int = 12, bucket_width=None) -> DataFrame:
    """For every non-US visit, an estimate of distinct users its website has seen so far."""
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    rows = clicks(lines, ["website", "user_id"])
    out = running(rows, ["website"], "seq", [RunningSketch("users_estimate", "user_id", lg_k)], **kw)
    return out.select("seq", "website", "users_estimate")


def audience_overlap(lines: DataFrame, sites_per_task: int = 1000) -> DataFrame:
    """For every two websites with common users, how many they are and their share of both audiences together.

    A user of very many websites has a pair for every two of them; the pairs
    of one user are dealt to one task for each ``sites_per_task`` websites.
    """
    audience = with_fields(lines).where("n_fields >= 5").select("user_id", "website").distinct()
    sites = audience.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / sites_per_task).cast("int").alias("parts"))
    rows = audience.join(sites, "user_id")
    left = rows.select("user_id", F.pmod(F.xxhash64("website"), "parts").cast("int").alias("part"), F.col("website").alias("website_a"))
    right = rows.select("user_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("website").alias("website_b"))
    common = left.join(right, ["user_id", "part"]).where("website_a < website_b").groupBy("website_a", "website_b").agg(F.count(F.lit(1)).alias("common_users"))
    users = audience.groupBy("website").agg(F.count(F.lit(1)).alias("users"))
    for side in ("a", "b"):
        common = common.join(users.select(F.col("website").alias(f"website_{side}"), F.col("users").alias(f"users_{side}")), f"website_{side}")
    return common.select("website_a", "website_b", "common_users",
                         (F.col("common_users") / (F.col("users_a") + F.col("users_b") - F.col("common_users"))).alias("overlap"))


def next_click_flows(lines: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """From each website, where users click next within ``gap``, and the share of the website's visits that do."""
    visits = parsed(lines, ["user_id", "received_at", "website"], F.col("n_fields") >= 5)
    moves = with_previous(visits, ["user_id"], "received_at", "seq", ["website"]).where(~_starts_session(gap))
    moves = moves.groupBy(F.col("previous.website").alias("website"), F.col("website").alias("next_website")).agg(F.count(F.lit(1)).alias("moves"))
    totals = visits.groupBy("website").agg(F.count(F.lit(1)).alias("visits"))
    return moves.join(totals, "website").select("website", "next_website", "moves", (F.col("moves") / F.col("visits")).alias("share"))


def _starts_session(gap: str) -> Column:
    """Whether a row comes ``gap`` or more after its user's row before it."""
    return F.coalesce(F.unix_micros("received_at") - F.unix_micros("previous.received_at") >= duration_us(gap), F.lit(True))


def session_rows(visits: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """The visits (``seq, user_id, received_at, website``) with the start of their session.

    Each user's visits are scanned day by day, so a user with very many visits is spread over tasks.
    """
    rows = with_previous(visits, ["user_id"], "received_at", "seq", []).withColumn("at", F.unix_micros("received_at"))
    start = RunningMax("session_start", F.when(_starts_session(gap), F.col("received_at")))
    return running(rows, ["user_id"], ["at", "seq"], [start], bucket_width=duration_us("1 day")).drop("at", "previous")


def sessions(rows: DataFrame) -> DataFrame:
    """One row per session of :func:`session_rows`: its last visit, number of visits and of different websites."""
    return rows.groupBy("user_id", "session_start").agg(
        F.max("received_at").alias("session_end"), F.count(F.lit(1)).alias("visits"), F.count_distinct("website").alias("websites"))


def typed_visits(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate lines into (typed visits, quarantined lines with fewer than five fields)."""
    rows = with_fields(once_per_seq(lines, ["received_at", "sent_at", "line"]))
    typed = rows.where(F.col("n_fields") >= 5).select("seq", "received_at", "sent_at", *FIELD_NAMES)
    bad = rows.where(F.col("n_fields") < 5).select(
        "seq", "received_at", "sent_at", "line", F.lit("fewer than five fields").alias("reason")
    )
    return typed, bad


def ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write typed visits and quarantined lines in one pass below ``out_dir``; return the typed rows.

    ``out_dir/records`` is partitioned by ``status``; quarantined lines keep
    their raw text and the reason.  Replaced as a whole on every run.
    """
    rows = with_fields(once_per_seq(lines, ["received_at", "sent_at", "line"]))
    typed = [F.col(c) for c in ("seq", "received_at", "sent_at", *FIELD_NAMES)]
    path = f"{out_dir}/records"
    write_validated(rows, typed, ["line"], F.col("n_fields") >= 5, "fewer than five fields", path)
    return read_typed(lines.sparkSession, path, ["seq", "received_at", "sent_at", *FIELD_NAMES])


# ---------------------------------------------------------------- entry points (spark, base_dir)


def visits_per_site_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_site_window(lines_table(spark, base_dir))


def visits_per_site_window_us(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_site_window(lines_table(spark, base_dir), us_only=True)


def visits_site_window_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_window_extreme(lines_table(spark, base_dir), largest=True)


def visits_site_window_min(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_window_extreme(lines_table(spark, base_dir), largest=False)


def visits_site_window_max_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    return busiest_inner_window(lines_table(spark, base_dir))


def visits_top_site_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_leader(lines_table(spark, base_dir), largest=True)


def visits_bottom_site_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_leader(lines_table(spark, base_dir), largest=False)


def visits_avg_time_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_time_window(lines_table(spark, base_dir))


def visits_country_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_window_counts(lines_table(spark, base_dir))


def visits_window_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_distinct_users(lines_table(spark, base_dir))


def visits_window_distinct_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_distinct_users_approx(lines_table(spark, base_dir))


def visits_event_time_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    counts, _late = event_time_counts(lines_table(spark, base_dir))
    return counts


def visits_wall_clock_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return wall_clock_counts(lines_table(spark, base_dir))


def site_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience_overlap(lines_table(spark, base_dir))


def site_next_click_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_click_flows(lines_table(spark, base_dir))


def visits_site_time_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_time_totals(lines_table(spark, base_dir))


def visits_running_distinct_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_distinct_lines(lines_table(spark, base_dir))


def visits_running_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_distinct_users(lines_table(spark, base_dir))


def visits_running_distinct_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_distinct_users_approx(lines_table(spark, base_dir))


def visit_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest(lines_table(spark, base_dir), new_run_dir(spark, "visit_lines_ingest"))


# ---------------------------------------------------------------- the same reports in SQL
# Plain SQL statements over a view named site_visit_lines, checked against the DataFrames by the tests.

_FIELDS = """
WITH d AS (SELECT DISTINCT seq, received_at, sent_at, line FROM site_visit_lines),
p AS (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d),
v AS (SELECT seq, received_at, sent_at, line, len(f) AS nf, f[1] AS user_id, f[4] AS country, f[5] AS website,
             CASE WHEN regexp_matches(f[6], '^-?[0-9]+$') THEN TRY_CAST(f[6] AS INTEGER) END AS time_spent
      FROM p)
"""
_W5 = "make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 5000)"
PER_SITE_WINDOW_SQL = _FIELDS + f"""
SELECT {_W5} AS window_start, website, count(*) AS visits FROM v WHERE nf >= 5 AND country <> 'US' GROUP BY 1, 2
"""
PER_SITE_WINDOW_US_SQL = _FIELDS + f"""
SELECT {_W5} AS window_start, website, count(*) AS visits FROM v WHERE nf >= 5 AND country = 'US' GROUP BY 1, 2
"""
SITE_WINDOW_MAX_SQL = f"""
SELECT window_start AS outer_start, website, max(visits) AS max_visits FROM ({PER_SITE_WINDOW_SQL}) GROUP BY 1, 2
"""
SITE_WINDOW_MIN_SQL = f"""
SELECT window_start AS outer_start, website, min(visits) AS min_visits FROM ({PER_SITE_WINDOW_SQL}) GROUP BY 1, 2
"""
TOP_SITE_WINDOW_SQL = f"""
SELECT window_start, website, visits FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY visits DESC, website) AS rn
  FROM ({PER_SITE_WINDOW_SQL})) WHERE rn = 1
"""
BOTTOM_SITE_WINDOW_SQL = f"""
SELECT window_start, website, visits FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY visits, website) AS rn
  FROM ({PER_SITE_WINDOW_SQL})) WHERE rn = 1
"""
AVG_TIME_WINDOW_SQL = _FIELDS + f"""
SELECT {_W5} AS window_start, website, CAST(trunc(sum(time_spent) / count(*)) AS BIGINT) AS avg_time
FROM v WHERE nf >= 6 AND country <> 'US' AND time_spent IS NOT NULL GROUP BY 1, 2
"""
COUNTRY_WINDOW_SQL = _FIELDS + f"""
SELECT {_W5} AS window_start, country, count(*) AS visits FROM v WHERE nf >= 4 GROUP BY 1, 2
"""
WINDOW_DISTINCT_USERS_SQL = _FIELDS + f"""
SELECT {_W5} AS window_start, website, count(DISTINCT user_id) AS users
FROM v WHERE nf >= 5 AND country <> 'US' GROUP BY 1, 2
"""
SITE_TIME_TOTALS_SQL = _FIELDS + """
SELECT website, count(*) AS visits, CAST(sum(time_spent) AS BIGINT) AS total_time,
       CAST(trunc(sum(time_spent) / count(*)) AS BIGINT) AS avg_time
FROM v WHERE nf >= 6 AND time_spent IS NOT NULL GROUP BY website
"""
RUNNING_DISTINCT_LINES_SQL = _FIELDS + """,
k AS (SELECT seq, website, CASE WHEN row_number() OVER (PARTITION BY website, line ORDER BY seq) = 1
                              THEN 1 ELSE 0 END AS first
      FROM v WHERE nf >= 5 AND country <> 'US')
SELECT seq, website, sum(first) OVER (PARTITION BY website ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS distinct_lines FROM k
"""
RUNNING_DISTINCT_USERS_SQL = _FIELDS + """,
k AS (SELECT seq, website, CASE WHEN row_number() OVER (PARTITION BY website, user_id ORDER BY seq) = 1
                              THEN 1 ELSE 0 END AS first
      FROM v WHERE nf >= 5 AND country <> 'US')
SELECT seq, website, sum(first) OVER (PARTITION BY website ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS distinct_users FROM k
"""
EVENT_TIME_COUNTS_SQL = _FIELDS + """,
h AS (SELECT *, max(sent_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM v)
SELECT time_bucket(INTERVAL 1 MINUTE, sent_at) AS window_start, website, count(*) AS visits FROM h
WHERE sent_at IS NOT NULL AND NOT coalesce(sent_at < high - INTERVAL 1 HOUR, false)
  AND nf >= 5 AND country <> 'US'
GROUP BY 1, 2
"""
TYPED_VISITS_SQL = """
WITH d AS (SELECT DISTINCT seq, received_at, sent_at, line FROM site_visit_lines),
p AS (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d)
SELECT seq, received_at, sent_at, f[1] AS user_id, f[2] AS network, f[3] AS ip, f[4] AS country, f[5] AS website,
       CASE WHEN regexp_matches(f[6], '^-?[0-9]+$') THEN TRY_CAST(f[6] AS INTEGER) END AS time_spent
FROM p WHERE len(f) >= 5
"""

# DuckDB keeps trailing empty fields, so they are cut off first.
_USER_VISITS = """
WITH f AS (SELECT DISTINCT seq, received_at, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM site_visit_lines),
v AS (SELECT seq, received_at, p[1] AS user_id, p[5] AS website FROM f WHERE len(p) >= 5),
g AS (SELECT *, lag(received_at) OVER u AS before, lag(website) OVER u AS last_site FROM v WINDOW u AS (PARTITION BY user_id ORDER BY received_at, seq))
"""
AUDIENCE_OVERLAP_SQL = _USER_VISITS + """
, a AS (SELECT DISTINCT user_id, website FROM v), n AS (SELECT website, count(*) AS users FROM a GROUP BY website),
c AS (SELECT x.website AS website_a, y.website AS website_b, count(*) AS common_users
      FROM a x JOIN a y ON x.user_id = y.user_id AND x.website < y.website GROUP BY ALL)
SELECT website_a, website_b, common_users, common_users / (s.users + t.users - common_users) AS overlap
FROM c JOIN n s ON s.website = website_a JOIN n t ON t.website = website_b
"""
NEXT_CLICK_FLOWS_SQL = _USER_VISITS + """
, n AS (SELECT website, count(*) AS visits FROM v GROUP BY website),
m AS (SELECT last_site, website AS next_website, count(*) AS moves FROM g WHERE received_at < before + INTERVAL 30 MINUTE GROUP BY ALL)
SELECT last_site AS website, next_website, moves, moves / visits AS share FROM m JOIN n ON n.website = last_site
"""
USER_SESSIONS_SQL = _USER_VISITS + """
, s AS (SELECT *, sum(CASE WHEN received_at < before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY received_at, seq) AS session FROM g)
SELECT user_id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS visits, count(DISTINCT website) AS websites
FROM s GROUP BY user_id, session
"""
