"""Person and place join jobs.

``person_names`` (person_id, name) and ``person_places`` (person_id, place)
are joined on ``person_id`` with bag semantics: repeated ids and duplicated
rows multiply matches.  Outer joins fill the missing side with the text
``NULL``; real nulls of matched rows stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.joins import count_matches, filled_join
from tallyflow.session import new_run_dir
from tallyflow.sinks.text import delimited_line, write_lines
from tallyflow.sources.tables import PERSON_LAYOUT, PLACE_LAYOUT, read_layout

# Output separator of each join job's text lines.
JOIN_SEPARATORS = {"inner": " ", "left": " ", "right": ",", "full": " "}


def names_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_layout(spark, base_dir, "person_names", PERSON_LAYOUT)


def places_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_layout(spark, base_dir, "person_places", PLACE_LAYOUT)


def person_places(names: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``person_id, name, place`` for the given join type."""
    return filled_join(names, places, "person_id", how).select("person_id", "name", "place")


def join_job(spark: SparkSession, base_dir: str, how: str, out_dir: str) -> DataFrame:
    """Read both feeds with their two-field layouts, join, and write text lines.

    Lines hold id, name and place separated by the job's separator, without
    quoting.  Returns the joined rows.
    """
    person_places(names_table(spark, base_dir), places_table(spark, base_dir), how).write.mode("overwrite").parquet(f"{out_dir}/rows")
    joined = spark.read.parquet(f"{out_dir}/rows")
    write_lines(joined, f"{out_dir}/{how}_join", delimited_line(["person_id", "name", "place"], JOIN_SEPARATORS[how]))
    return joined


def place_counts(names: DataFrame, places: DataFrame) -> DataFrame:
    """Number of place rows for every distinct person id (0 when none)."""
    return count_matches(names, places, "person_id", "places")


def person_place_inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return join_job(spark, base_dir, "inner", new_run_dir(spark, "person_place_inner_join"))


def person_place_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return join_job(spark, base_dir, "left", new_run_dir(spark, "person_place_left_join"))


def person_place_right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return join_job(spark, base_dir, "right", new_run_dir(spark, "person_place_right_join"))


def person_place_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return join_job(spark, base_dir, "full", new_run_dir(spark, "person_place_full_join"))


def person_place_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_counts(names_table(spark, base_dir), places_table(spark, base_dir))


# The same reports as plain SQL over tables person_names and person_places, checked against the DataFrames by the tests.
INNER_JOIN_SQL = """
SELECT n.person_id, n.name, p.place FROM person_names n JOIN person_places p ON n.person_id = p.person_id
"""
LEFT_JOIN_SQL = """
SELECT n.person_id, n.name, CASE WHEN p.person_id IS NULL THEN 'NULL' ELSE p.place END AS place
FROM person_names n LEFT JOIN person_places p ON n.person_id = p.person_id
"""
RIGHT_JOIN_SQL = """
SELECT p.person_id, CASE WHEN n.person_id IS NULL THEN 'NULL' ELSE n.name END AS name, p.place
FROM person_names n RIGHT JOIN person_places p ON n.person_id = p.person_id
"""
FULL_JOIN_SQL = """
SELECT coalesce(n.person_id, p.person_id) AS person_id,
       CASE WHEN n.person_id IS NULL THEN 'NULL' ELSE n.name END AS name,
       CASE WHEN p.person_id IS NULL THEN 'NULL' ELSE p.place END AS place
FROM person_names n FULL JOIN person_places p ON n.person_id = p.person_id
"""
PLACE_COUNTS_SQL = """
SELECT i.person_id, count(p.person_id) AS places
FROM (SELECT DISTINCT person_id FROM person_names) i LEFT JOIN person_places p ON i.person_id = p.person_id
GROUP BY i.person_id
"""
