"""Relations that must hold between reports on the same feed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.blocks import positions
from tallyflow.plans import cabs, numbers, people, profits, series, visits


@pytest.fixture(scope="module")
def base(data_root):
    return str(data_root / "sf0.01")


def test_parity_branches_partition_the_numbers(spark, base):
    even, odd = numbers.numbers_even(spark, base), numbers.numbers_odd(spark, base)
    kept = numbers.numbers_table(spark, base).where(F.col("n").isNotNull())
    assert even.join(odd, "seq").count() == 0
    assert even.count() + odd.count() == kept.count()


def test_gender_classes_partition_the_roster(spark, base):
    male, female = people.people_male(spark, base), people.people_female(spark, base)
    counts = {r.gender_class: r.people for r in people.people_gender_counts(spark, base).collect()}
    assert male.join(female, "seq").count() == 0
    assert counts["male"] == male.count() and counts["female"] == female.count()
    assert sum(counts.values()) == people.roster_table(spark, base).count()


def test_us_and_non_us_windows_count_every_parsed_line(spark, base):
    lines = visits.lines_table(spark, base)
    total = visits.per_site_window(lines).agg(F.sum("visits")).first()[0] + \
        visits.per_site_window(lines, us_only=True).agg(F.sum("visits")).first()[0]
    assert total == visits.parsed(lines, [], F.col("n_fields") >= 5).count()


def test_top_destination_heads_the_full_ranking(spark, base):
    top = cabs.trips_top_destination(spark, base).first()
    ranking = cabs.trips_passengers_by_destination(spark, base).orderBy(F.desc("passengers"), "destination").first()
    assert (top.destination, top.passengers) == (ranking.destination, ranking.passengers)


def test_routes_add_up_to_destinations(spark, base):
    routes = cabs.route_passenger_totals(spark, base).groupBy("destination").agg(F.sum("trips").alias("t"))
    trips = cabs.trips_table(spark, base)
    with_pickup = cabs.passengers_by_destination(trips.where(F.col("pickup").isNotNull()))
    assert sorted(routes.collect()) == sorted(with_pickup.select("destination", F.col("trips").alias("t")).collect())


def test_shares_add_up_to_one(spark, base):
    total = cabs.cab_type_passenger_share(spark, base).agg(F.sum("share")).first()[0]
    assert total == pytest.approx(1.0)


def test_last_running_count_equals_name_total(spark, base):
    last = people.running_name_count(spark, base).groupBy("first_name").agg(F.max("running_count").alias("total"))
    assert sorted(last.collect()) == sorted(people.first_name_totals(spark, base).collect())


def test_block_counts_and_sliding_sums_agree_with_blocks(spark, base):
    blocks = series.series_block_sum(spark, base)
    per_series = blocks.groupBy("series_id").agg(F.count(F.lit(1)).alias("blocks"))
    totals = series.series_key_totals(spark, base).where(F.col("blocks") > 0).select("series_id", "blocks")
    assert sorted(per_series.collect()) == sorted(totals.collect())
    readings = series.kept_readings(series.readings_table(spark, base))
    numbered = positions(readings, ["series_id"], "seq", "pos")
    tenth = numbered.where(F.col("pos") % 10 == 0).select("seq", "series_id", (F.col("pos") / 10).cast("long").alias("block_no"))
    sliding = series.series_sliding_block_sum(spark, base).join(tenth, ["seq", "series_id"])
    assert sorted(sliding.select("series_id", "block_no", F.col("last10_sum").alias("block_sum")).collect()) == \
        sorted(blocks.collect())


def test_running_sales_reports_agree(spark, base):
    mins = profits.profit_running_min(spark, base).select("seq", F.col("profit").alias("a"))
    min_by = profits.profit_running_min_by(spark, base).select("seq", F.col("profit").alias("b"))
    assert mins.join(min_by, "seq").where(F.col("a") != F.col("b")).count() == 0
    avg = profits.profit_running_avg(spark, base)
    reduced = profits.running_reduce(profits.profits_table(spark, base))
    diff = avg.join(reduced, "seq").where(F.abs(F.col("running_avg") - F.col("profit_sum") / F.col("row_count")) > 1e-9)
    assert diff.count() == 0


def test_distinct_users_never_exceed_distinct_lines(spark, base):
    users = visits.visits_running_distinct_users(spark, base)
    lines = visits.visits_running_distinct_lines(spark, base)
    assert users.join(lines, ["seq", "website"]).where(F.col("distinct_users") > F.col("distinct_lines")).count() == 0
    assert users.count() == lines.count()
