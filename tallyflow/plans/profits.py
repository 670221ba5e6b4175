"""Sales line jobs over ``profit_records``.

Each line has a position ``seq`` (unique, date order), the sale date as
``dd-MM-yyyy`` text, a month name, category, product and an INT profit.
Months compare exactly, so ``June``, ``june``, ``Jun`` and ``June `` are four
keys; the twelve clean names hold almost all rows, which is why the running
reports use the bucketed scan rather than one window per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import top_per_group
from tallyflow.operators.running import (
    RunningArgMin,
    RunningCount,
    RunningFirst,
    RunningMax,
    RunningMin,
    RunningSum,
    Scan,
    running,
)
from tallyflow.session import new_run_dir
from tallyflow.sinks.validated import read_typed, write_validated
from tallyflow.sources.tables import read_table

SALE_DATE_PATTERN = "^[0-9]{2}-[0-9]{2}-[0-9]{4}\\z"
ROLLING_REPORTS = ("sum", "min", "min_by", "max", "max_by")


def profits_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "profit_records")


# ---------------------------------------------------------------- batch reports


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Total profit and lines per (month, category)."""
    kept = sales.where(F.col("month").isNotNull() & F.col("category").isNotNull() & F.col("profit").isNotNull())
    return kept.groupBy("month", "category").agg(
        F.sum(F.col("profit").cast("bigint")).alias("total_profit"), F.count(F.lit(1)).alias("lines")
    )


def month_leaders(sales: DataFrame) -> DataFrame:
    """Per month, the product with the largest profit sum (ties: smallest product)."""
    kept = sales.where(F.col("month").isNotNull() & F.col("product").isNotNull() & F.col("profit").isNotNull())
    sums = kept.groupBy("month", "product").agg(F.sum(F.col("profit").cast("bigint")).alias("total_profit"))
    return top_per_group(sums, ["month"], "total_profit", "product").select("month", "product", "total_profit")


TYPED_SALES_COLUMNS = ["seq", "sale_date", "month", "category", "product", "profit"]


def _sale_date() -> Column:
    text = F.col("sale_date")
    return F.when(text.rlike(SALE_DATE_PATTERN), F.try_to_date(text, "dd-MM-yyyy"))


def typed_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate lines into (typed sales with a real date, quarantined lines without profit)."""
    typed = sales.where(F.col("profit").isNotNull()).select(
        "seq", _sale_date().alias("sale_date"), "month", "category", "product", "profit"
    )
    bad = sales.where(F.col("profit").isNull()).withColumn("reason", F.lit("missing profit"))
    return typed, bad


def ingest(sales: DataFrame, out_dir: str) -> DataFrame:
    """Write typed sales and quarantined lines in one pass below ``out_dir``; return the typed rows.

    ``out_dir/records`` is partitioned by ``status``; lines without a profit
    are quarantined with their raw date text and a reason.  The number of
    typed lines whose date did not read is written as ``date_failures``.
    Everything is replaced on every run, so each seq is written once.
    """
    typed = [F.col("seq"), _sale_date().alias("sale_date"), F.col("month"), F.col("category"),
             F.col("product"), F.col("profit")]
    path = f"{out_dir}/records"
    write_validated(sales, typed, ["sale_date"], F.col("profit").isNotNull(), "missing profit", path)
    written = read_typed(sales.sparkSession, path, TYPED_SALES_COLUMNS)
    written.where(F.col("sale_date").isNull()).agg(F.count(F.lit(1)).alias("date_failures")).write.mode(
        "overwrite"
    ).json(f"{out_dir}/date_failures")
    return written


# ---------------------------------------------------------------- per-line running reports


def used_lines(sales: DataFrame) -> DataFrame:
    """Lines that carry a month and a profit."""
    return sales.where(F.col("month").isNotNull() & F.col("profit").isNotNull()).select(
        "seq", "month", "category", "product", "profit"
    )


def rolling(sales: DataFrame, reports: Sequence[str] = ROLLING_REPORTS, bucket_width: int | None = None,
            scan: Scan = running) -> DataFrame:
    """Per-line running figures of each month, one column group per requested report.

    ``sum``/``min``/``max`` pair the running figure with the month's first
    category and product; ``min_by``/``max_by`` carry the whole record that
    holds the running extreme (earliest on ties).  ``reduce`` adds the
    running line count.  All requested figures share one scan.
    """
    reports = set(reports)
    aggs = []
    if reports & {"sum", "min", "max", "reduce", "avg"}:
        aggs.append(RunningFirst("first", ["category", "product"]))
    if reports & {"sum", "reduce", "avg"}:
        aggs.append(RunningSum("run_sum", "profit"))
    if reports & {"reduce", "avg"}:
        aggs.append(RunningCount("run_count"))
    if "min" in reports:
        aggs.append(RunningMin("run_min", "profit"))
    if "max" in reports:
        aggs.append(RunningMax("run_max", "profit"))
    if "min_by" in reports:
        aggs.append(RunningArgMin("arg_min", "profit", ["category", "product"]))
    if "max_by" in reports:
        aggs.append(RunningArgMin("arg_max", "profit", ["category", "product"], largest=True))
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    return scan(used_lines(sales), ["month"], "seq", aggs, **kw)


def report_rows(rolled: DataFrame, report: str) -> DataFrame:
    """One report's rows: ``seq, month, category, product, profit, unit``."""
    one = F.lit(1).alias("unit")
    if report in ("sum", "min", "max"):
        value = {"sum": "run_sum", "min": "run_min", "max": "run_max"}[report]
        return rolled.select("seq", "month", F.col("first.category").alias("category"),
                             F.col("first.product").alias("product"), F.col(value).alias("profit"), one)
    struct = {"min_by": "arg_min", "max_by": "arg_max"}[report]
    return rolled.select("seq", "month", F.col(f"{struct}.category").alias("category"),
                         F.col(f"{struct}.product").alias("product"), F.col(f"{struct}.v").alias("profit"), one)


def running_report(sales: DataFrame, report: str, bucket_width: int | None = None) -> DataFrame:
    return report_rows(rolling(sales, [report], bucket_width), report)


def running_reduce(sales: DataFrame, bucket_width: int | None = None, scan: Scan = running) -> DataFrame:
    """Running profit sum and line count per month, with the month's first category and product."""
    rolled = rolling(sales, ["reduce"], bucket_width, scan)
    return rolled.select("seq", "month", F.col("first.category").alias("category"),
                         F.col("first.product").alias("product"), F.col("run_sum").alias("profit_sum"),
                         F.col("run_count").alias("row_count"))


def running_avg(sales: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Running mean profit per line of each month."""
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    rolled = running(used_lines(sales), ["month"], "seq", [RunningSum("s", "profit"), RunningCount("n")], **kw)
    return rolled.select("seq", "month", (F.col("s") / F.col("n")).alias("running_avg"))


def projection(sales: DataFrame) -> DataFrame:
    """Every line with a profit as ``seq, month, category, product, profit, unit``."""
    return sales.where(F.col("profit").isNotNull()).select(
        "seq", "month", "category", "product", "profit", F.lit(1).alias("unit")
    )


def rolling_report(sales: DataFrame, bucket_width: int | None = None, scan: Scan = running) -> DataFrame:
    """All five running reports from one scan, as ``report, seq, month, category, product, profit, unit``."""
    rolled = rolling(sales, ROLLING_REPORTS, bucket_width, scan)
    sources = {"sum": ("first", "run_sum"), "min": ("first", "run_min"), "max": ("first", "run_max"), "min_by": ("arg_min", "arg_min.v"), "max_by": ("arg_max", "arg_max.v")}
    reports = [F.struct(F.lit(name).alias("report"), F.col(f"{record}.category").alias("category"), F.col(f"{record}.product").alias("product"),
                        F.col(value).cast("bigint").alias("profit")) for name, (record, value) in sources.items()]
    return rolled.select("seq", "month", F.inline(F.array(*reports))).select("report", "seq", "month", "category", "product", "profit", F.lit(1).alias("unit"))


# ---------------------------------------------------------------- entry points (spark, base_dir)


def profit_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_totals(profits_table(spark, base_dir))


def profit_month_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    return month_leaders(profits_table(spark, base_dir))


def profit_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest(profits_table(spark, base_dir), new_run_dir(spark, "profit_lines_ingest"))


def profit_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_report(profits_table(spark, base_dir), "sum")


def profit_running_min(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_report(profits_table(spark, base_dir), "min")


def profit_running_min_by(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_report(profits_table(spark, base_dir), "min_by")


def profit_running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_report(profits_table(spark, base_dir), "max")


def profit_running_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_report(profits_table(spark, base_dir), "max_by")


def profit_running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_reduce(profits_table(spark, base_dir))


def profit_running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_avg(profits_table(spark, base_dir))


def profit_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection(profits_table(spark, base_dir))


# ---------------------------------------------------------------- the same reports in SQL
# Plain SQL statements over a view named profit_records, checked against the DataFrames by the tests.

MONTHLY_TOTALS_SQL = """
SELECT month, category, CAST(sum(profit) AS BIGINT) AS total_profit, count(*) AS lines FROM profit_records
WHERE month IS NOT NULL AND category IS NOT NULL AND profit IS NOT NULL GROUP BY month, category
"""
MONTH_LEADERS_SQL = """
WITH s AS (SELECT month, product, CAST(sum(profit) AS BIGINT) AS total_profit FROM profit_records
           WHERE month IS NOT NULL AND product IS NOT NULL AND profit IS NOT NULL GROUP BY month, product),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_profit DESC, product) AS rn FROM s)
SELECT month, product, total_profit FROM r WHERE rn = 1
"""
TYPED_SALES_SQL = """
SELECT seq, CASE WHEN regexp_matches(sale_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
                 THEN TRY_CAST(try_strptime(sale_date, '%d-%m-%Y') AS DATE) END AS sale_date,
       month, category, product, profit
FROM profit_records WHERE profit IS NOT NULL
"""
_USED = "FROM profit_records WHERE month IS NOT NULL AND profit IS NOT NULL"
_W = "WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_FIRST = "first_value(category) OVER w AS category, first_value(product) OVER w AS product"
RUNNING_SUM_SQL = f"SELECT seq, month, {_FIRST}, CAST(sum(profit) OVER w AS BIGINT) AS profit, 1 AS unit {_USED} {_W}"
RUNNING_MIN_SQL = f"SELECT seq, month, {_FIRST}, min(profit) OVER w AS profit, 1 AS unit {_USED} {_W}"
RUNNING_MAX_SQL = f"SELECT seq, month, {_FIRST}, max(profit) OVER w AS profit, 1 AS unit {_USED} {_W}"
RUNNING_MIN_BY_SQL = f"""
WITH m AS (SELECT seq, month, min({{'p': profit, 's': seq, 'c': category, 'd': product}}) OVER w AS b {_USED} {_W})
SELECT seq, month, b.c AS category, b.d AS product, b.p AS profit, 1 AS unit FROM m
"""
RUNNING_MAX_BY_SQL = f"""
WITH m AS (SELECT seq, month, min({{'p': -CAST(profit AS BIGINT), 's': seq, 'c': category, 'd': product, 'v': profit}})
           OVER w AS b {_USED} {_W})
SELECT seq, month, b.c AS category, b.d AS product, b.v AS profit, 1 AS unit FROM m
"""
RUNNING_REDUCE_SQL = f"""
SELECT seq, month, {_FIRST}, CAST(sum(profit) OVER w AS BIGINT) AS profit_sum, count(*) OVER w AS row_count
{_USED} {_W}
"""
RUNNING_AVG_SQL = f"SELECT seq, month, sum(profit) OVER w / count(*) OVER w AS running_avg {_USED} {_W}"
PROJECTION_SQL = """
SELECT seq, month, category, product, profit, 1 AS unit FROM profit_records WHERE profit IS NOT NULL
"""
ROLLING_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, seq, month, category, product, CAST(profit AS BIGINT) AS profit, unit FROM ({sql})"
    for name, sql in (
        ("sum", RUNNING_SUM_SQL), ("min", RUNNING_MIN_SQL), ("min_by", RUNNING_MIN_BY_SQL),
        ("max", RUNNING_MAX_SQL), ("max_by", RUNNING_MAX_BY_SQL),
    )
)
