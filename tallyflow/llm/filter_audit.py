"""How filters of a cleaning step interact: what each removes, repeats or costs, in every order they may run in.

Every filter has its own table of failing ids, stored once.  The documents are
then split filter by filter: a left-anti join with a filter's ids leaves those
that pass it, a left-semi join those that it fails, which are marked with its
name.  After the last filter each document carries the names of all that it
fails, and the survivors of any prefix of any order are the documents that
carry none of that prefix's names.  So the orders share one walk of two joins
for each filter, and only counts per part are left to add up.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import new_run_dir, written
from tallyflow.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = r"[#$%&*|]"
REPEATED = "E"


def text_tests(text: Column) -> dict[str, Column]:
    """When a text fails: A few words, B repetitive words, C many capitals, D symbols of markup or code."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def audit_text_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       part_col: str = "source") -> DataFrame:
    """Audit the filters of :func:`text_tests` and E, the repeats of a text that a smaller id has, per part of the table.

    ``labels`` holds ``id_col``, ``quality`` and ``toxic``; repeated ids count
    as labelled if one of their rows is.  A null text is empty, and a null part
    is the part named by the empty string.  Rows with a null id have no label
    and repeat nothing; rows that share id and text are all kept by E or all
    fail it.  Returns the columns of :func:`filter_orders`, with ``good_lost``
    and ``toxic_lost``; no documents give no rows.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "filter-audit")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    tests = text_tests(F.col("text"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    fails = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]), lambda name: name.isNotNull())
    # Row numbers are fixed by writing them, and tell repeated ids apart.
    judged = written(rows.select(F.monotonically_increasing_id().alias("row"), "id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                                 fails.alias("fails")), f"{folder}/judged")
    judged.select("row", F.explode("fails").alias("filter")).write.partitionBy("filter").parquet(f"{folder}/failing")
    # The smallest id of each text stays; looking for the pair of both spreads a text that is very common.
    first = judged.groupBy("digest").agg(F.min("id").alias("id"))
    repeats = judged.filter("id is not null").join(first, ["digest", "id"], "left_anti").select("row")
    repeats.withColumn("filter", F.lit(REPEATED)).write.mode("append").partitionBy("filter").parquet(f"{folder}/failing")
    stored = spark.read.schema("row bigint, filter string").parquet(f"{folder}/failing")
    failing = {name: stored.filter(F.col("filter") == name).select("row") for name in [*tests, REPEATED]}
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_orders(judged.select("row", "id", "part").join(marks, "id", "left").drop("id"), failing, "row", ["part"], ["good", "toxic"], folder)


def filter_orders(rows: DataFrame, failing: Mapping[str, DataFrame], key: str, parts: Sequence[str], losses: Sequence[str],
                  folder: str) -> DataFrame:
    """Counts per part for each step of every order of the filters.

    ``failing`` holds one table of ``key`` values per filter, ``rows`` unique
    non-null keys with the columns ``parts`` and the flags ``losses``.  Returns
    ``*parts, filter_order, step`` and, all within the part: ``kept`` after the
    step, ``removed`` in it, ``redundant`` (failing its filter but removed
    earlier), ``unique_fails`` (failing no other filter), ``<flag>_lost`` for
    each flag (removed in the step with the flag set) and ``shapley``, what the
    step's filter removes summed over all orders.  ``folder`` takes the tables
    between joins.  The result has ``n! * n`` rows per part, so more than
    seven filters are refused.
    """
    if len(failing) > 7:
        raise ValueError("every order of more than seven filters would be too many")
    rows = rows.withColumn("failed", F.array().cast("array<string>"))
    for name, ids in failing.items():
        passed = rows.join(ids, key, "left_anti")
        caught = rows.join(ids, key, "left_semi").withColumn("failed", F.array_append("failed", F.lit(name)))
        rows = written(passed.unionByName(caught), f"{folder}/after-{name}")
    lost = [F.count_if(F.col(flag)).alias(flag) for flag in losses]
    classes = rows.groupBy(*parts, "failed").agg(F.count(F.lit(1)).alias("n"), *lost)
    return _every_order(classes, list(failing), parts, losses)


def _every_order(classes: DataFrame, names: list[str], parts: Sequence[str], losses: Sequence[str]) -> DataFrame:
    """Add up classes of documents that fail the same filters into the steps of all orders."""
    # What happens in a step depends on which filters ran before, not on their order.
    before = [(name, list(some)) for name in names for k in range(len(names)) for some in combinations([n for n in names if n != name], k)]
    prefixes = F.array(*[F.struct(F.lit(name).alias("filter"), F.array(*map(F.lit, some)).cast("array<string>").alias("before")) for name, some in before])
    steps = classes.select(*parts, "failed", "n", *losses, F.inline(prefixes))
    fails, gone = F.array_contains("failed", F.col("filter")), F.arrays_overlap("failed", "before")
    total = lambda column, where: F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0)).cast("bigint")
    counts = steps.groupBy(*parts, "filter", "before").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"), total("n", fails & gone).alias("redundant"),
        total("n", fails & (F.size("failed") == 1)).alias("unique_fails"), *[total(flag, fails & ~gone).alias(f"{flag}_lost") for flag in losses])
    orders = [("".join(order), step + 1, name, sorted(order[:step], key=names.index)) for order in permutations(names) for step, name in enumerate(order)]
    table = classes.sparkSession.createDataFrame(orders, "filter_order string, step int, filter string, before array<string>")
    full = counts.join(F.broadcast(table), ["filter", "before"])
    shares = full.groupBy(*parts, "filter").agg(F.sum("removed").alias("shapley"))
    return full.join(shares, [*parts, "filter"]).select(*parts, "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                                         *[f"{flag}_lost" for flag in losses], "shapley")


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each source, in each of their 120 orders."""
    return audit_text_filters(read_table(spark, base_dir, "documents", ["doc_id", "text", "source"]), read_table(spark, base_dir, "labels"))
