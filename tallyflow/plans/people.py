"""People record jobs over ``people_roster``.

Records arrive in ``seq`` order with an arrival time ``received_at``.
First names compare exactly (case, spaces and Unicode as stored); gender
tests ignore letter case but not spaces, so `` male`` is neither male nor
female.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.fields import equals_ignore_case
from tallyflow.operators.running import RunningCount, Scan, running
from tallyflow.operators.windows import sliding_extreme
from tallyflow.sources.tables import read_table

RECORD_COLUMNS = ["seq", "first_name", "last_name", "gender"]


def roster_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "people_roster")


def with_gender(people: DataFrame, gender: str) -> DataFrame:
    """Records whose gender equals ``gender`` ignoring case, untrimmed."""
    return people.where(equals_ignore_case("gender", gender)).select(*RECORD_COLUMNS)


def gender_counts(people: DataFrame) -> DataFrame:
    """Records per class: ``male``, ``female`` or ``other`` (null, empty, padded, unknown)."""
    cls = (
        F.when(equals_ignore_case("gender", "male"), F.lit("male"))
        .when(equals_ignore_case("gender", "female"), F.lit("female"))
        .otherwise(F.lit("other"))
    )
    return people.select(cls.alias("gender_class")).groupBy("gender_class").agg(F.count(F.lit(1)).alias("people"))


def name_totals(people: DataFrame) -> DataFrame:
    """Records per first name."""
    named = people.where(F.col("first_name").isNotNull())
    return named.groupBy("first_name").agg(F.count(F.lit(1)).alias("total"))


def running_name_counts(people: DataFrame, bucket_width: int | None = None, scan: Scan = running) -> DataFrame:
    """For every record with a first name, how often that name has appeared so far."""
    named = people.where(F.col("first_name").isNotNull()).select("seq", "received_at", "first_name")
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    return scan(named, ["first_name"], "seq", [RunningCount("running_count")], **kw)


def sliding_name_max(
    people: DataFrame, length: str = "2 seconds", every: str = "1 second", bucket_width: int | None = None
) -> DataFrame:
    """Highest running name count per first name in sliding windows of arrival time."""
    counted = running_name_counts(people, bucket_width)
    return sliding_extreme(counted, "received_at", length, every, ["first_name"], "running_count", "max_count")


def people_male(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_gender(roster_table(spark, base_dir), "male")


def people_female(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_gender(roster_table(spark, base_dir), "female")


def people_gender_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return gender_counts(roster_table(spark, base_dir))


def first_name_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_totals(roster_table(spark, base_dir))


def name_count_sliding_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return sliding_name_max(roster_table(spark, base_dir))


def running_name_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the running first-name count: ``seq, first_name, running_count``."""
    return running_name_counts(roster_table(spark, base_dir)).select("seq", "first_name", "running_count")


# The same reports as plain SQL over table people_roster, checked against the DataFrames by the tests.
MALE_SQL = "SELECT seq, first_name, last_name, gender FROM people_roster WHERE lower(gender) = 'male'"
FEMALE_SQL = "SELECT seq, first_name, last_name, gender FROM people_roster WHERE lower(gender) = 'female'"
GENDER_COUNTS_SQL = """
SELECT CASE WHEN lower(gender) = 'male' THEN 'male' WHEN lower(gender) = 'female' THEN 'female' ELSE 'other' END
       AS gender_class, count(*) AS people
FROM people_roster GROUP BY 1
"""
NAME_TOTALS_SQL = """
SELECT first_name, count(*) AS total FROM people_roster WHERE first_name IS NOT NULL GROUP BY first_name
"""
RUNNING_NAME_COUNT_SQL = """
SELECT seq, first_name, count(*) OVER (PARTITION BY first_name ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM people_roster WHERE first_name IS NOT NULL
"""
SLIDING_NAME_MAX_SQL = """
WITH c AS (SELECT received_at, first_name, count(*) OVER (PARTITION BY first_name ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rc
           FROM people_roster WHERE first_name IS NOT NULL),
w AS (SELECT time_bucket(INTERVAL 1 SECOND, received_at) AS s, first_name, rc FROM c
      UNION ALL
      SELECT time_bucket(INTERVAL 1 SECOND, received_at) - INTERVAL 1 SECOND, first_name, rc FROM c)
SELECT s AS window_start, first_name, max(rc) AS max_count FROM w GROUP BY s, first_name
"""
