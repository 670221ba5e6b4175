"""Small hand-made feeds with known answers: ties, sentinels, repeated keys, dirty values.

All records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyflow.plans import cabs, numbers, people, persons, profits, series, visits, words
from tallyflow.sources.tables import TRIP_LAYOUT, parse_delimited

TRIP_LINES = [
    "c1,P1,Mini,Ari,yes,North,Port,4",
    "c1,P1,Mini,Ari,no,'null','null','null'",
    "c2,P2,SUV,Bo,YES,North,Park,1",
    "c2,P2,SUV,Bo,yes,South,Park,2",
    "c3,P3,Mini,Ari,yes,South,Park,0",
]


@pytest.fixture(scope="module")
def trips(spark):
    lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(TRIP_LINES)], "seq long, value string")
    parsed = parse_delimited(lines, TRIP_LAYOUT).withColumn("reported_at", F.lit(None).cast("timestamp"))
    # A redelivered copy of the first report must count once.
    return parsed.unionByName(parsed.where("seq = 1"))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_destination_counts_passengers_not_trips(trips):
    assert _rows(cabs.top_destination(trips), "destination", "passengers") == [("Port", 4)]


def test_mean_passengers(trips):
    assert _rows(cabs.avg_by_pickup(trips), "pickup", "avg_passengers") == [("North", 2.5), ("South", 1.0)]
    assert _rows(cabs.avg_by_driver(trips), "driver", "avg_passengers") == [("Ari", 2.0), ("Bo", 1.5)]


@pytest.mark.parametrize("width", [1, 1 << 22])
def test_running_cab_reports(trips, width):
    assert _rows(cabs.running_peak_by_pickup(trips, width), "seq", "pickup", "peak_total") == [
        (1, "North", 4), (3, "North", 5), (4, "South", 2), (5, "South", 2)]
    assert _rows(cabs.running_avg_by_pickup(trips, width), "seq", "running_avg") == [
        (1, 4.0), (3, 2.5), (4, 2.0), (5, 1.0)]
    assert _rows(cabs.running_avg_by_driver(trips, width), "seq", "driver", "running_avg") == [
        (1, "Ari", "4.00"), (3, "Bo", "1.00"), (4, "Bo", "1.50")]
    assert _rows(cabs.running_top_destination(trips, width), "seq", "destination", "total") == [
        (1, "Port", 4), (3, "Port", 4), (4, "Port", 4), (5, "Port", 4)]


def test_typed_trips_decode_sentinels(trips):
    typed, bad = cabs.typed_trips(trips)
    got = {r.seq: r for r in typed.collect()}
    assert len(got) == 5 and bad.count() == 0
    assert got[2].pickup is None and got[2].passengers is None and got[2].ongoing is False
    assert got[3].ongoing is True and got[5].passengers == 0


SALES = [
    ("01-03-2024", "March", "C1", "Pen", 20),
    ("02-03-2024", "March", "C2", "Ink", 5),
    ("03-03-2024", "March", "C3", "Pad", 35),
    ("04-03-2024", "March", "C4", "Cap", 5),
    ("05-03-2024", "March", "C5", "Mug", 35),
]


@pytest.fixture(scope="module")
def sales(spark):
    rows = [(i + 1, *r) for i, r in enumerate(SALES)]
    rows.append((6, "31-02-2024", None, "C6", "Nib", 7))  # no month: left out of running reports
    rows.append((7, "1/3/2024", "March", "C7", "Box", None))  # no profit: left out
    return spark.createDataFrame(rows, "seq long, sale_date string, month string, category string, "
                                       "product string, profit int")


@pytest.mark.parametrize("width", [2, 1 << 22])
def test_running_sales_reports(sales, width):
    def report(name):
        return _rows(profits.running_report(sales, name, width), "seq", "product", "profit", "unit")

    assert report("sum") == [(1, "Pen", 20, 1), (2, "Pen", 25, 1), (3, "Pen", 60, 1), (4, "Pen", 65, 1),
                             (5, "Pen", 100, 1)]
    assert report("min") == [(1, "Pen", 20, 1), (2, "Pen", 5, 1), (3, "Pen", 5, 1), (4, "Pen", 5, 1),
                             (5, "Pen", 5, 1)]
    assert report("min_by") == [(1, "Pen", 20, 1), (2, "Ink", 5, 1), (3, "Ink", 5, 1), (4, "Ink", 5, 1),
                                (5, "Ink", 5, 1)]
    assert report("max") == [(1, "Pen", 20, 1), (2, "Pen", 20, 1), (3, "Pen", 35, 1), (4, "Pen", 35, 1),
                             (5, "Pen", 35, 1)]
    assert report("max_by") == [(1, "Pen", 20, 1), (2, "Pen", 20, 1), (3, "Pad", 35, 1), (4, "Pad", 35, 1),
                                (5, "Pad", 35, 1)]
    assert _rows(profits.running_avg(sales, width), "seq", "running_avg") == [
        (1, 20.0), (2, 12.5), (3, 20.0), (4, 16.25), (5, 20.0)]
    assert _rows(profits.running_reduce(sales, width), "seq", "category", "profit_sum", "row_count") == [
        (1, "C1", 20, 1), (2, "C1", 25, 2), (3, "C1", 60, 3), (4, "C1", 65, 4), (5, "C1", 100, 5)]


def test_typed_sales_dates(sales):
    typed, bad = profits.typed_sales(sales)
    dates = {r.seq: r.sale_date for r in typed.collect()}
    assert dates[1] == dt.date(2024, 3, 1) and dates[6] is None and 7 not in dates
    assert bad.count() == 1


@pytest.fixture(scope="module")
def names_places(spark):
    names = spark.createDataFrame([(1, "Ari"), (2, "Bo")], "person_id long, name string")
    places = spark.createDataFrame([(1, "Oslo"), (1, "New York"), (3, "Lima")], "person_id long, place string")
    return names, places


def test_joins_fill_missing_side(names_places):
    names, places = names_places
    inner = [(1, "Ari", "New York"), (1, "Ari", "Oslo")]
    assert _rows(persons.person_places(names, places, "inner"), "person_id", "name", "place") == inner
    assert _rows(persons.person_places(names, places, "left"), "person_id", "name", "place") == sorted(
        inner + [(2, "Bo", "NULL")])
    assert _rows(persons.person_places(names, places, "right"), "person_id", "name", "place") == sorted(
        inner + [(3, "NULL", "Lima")])
    assert _rows(persons.person_places(names, places, "full"), "person_id", "name", "place") == sorted(
        inner + [(2, "Bo", "NULL"), (3, "NULL", "Lima")])
    assert _rows(persons.place_counts(names, places), "person_id", "places") == [(1, 2), (2, 0)]


def test_real_null_stays_null_in_matched_rows(spark):
    names = spark.createDataFrame([(1, None), (1, "Ari")], "person_id long, name string")
    places = spark.createDataFrame([(1, None)], "person_id long, place string")
    got = [tuple(r) for r in persons.person_places(names, places, "full").collect()]
    assert sorted(got, key=str) == sorted([(1, None, None), (1, "Ari", None)], key=str)


def test_prefix_lines_and_words(spark):
    lines = spark.createDataFrame(
        [(i, t) for i, t in enumerate(["Nile", "Nile", "nile", "Nile Delta", "Amazon", " North", "Ñandú", "",
                                       "Nile\t", "New\tNile  Nile"])],
        "line_no long, line string")
    assert _rows(words.line_counts(lines), "line", "occurrences") == sorted([
        ("New\tNile  Nile", 1), ("Nile", 2), ("Nile Delta", 1), ("Nile\t", 1)])
    assert _rows(words.token_counts(lines), "word", "occurrences") == [
        ("New", 1), ("Nile", 6), ("North", 1)]


def test_parity_routing(spark):
    nums = spark.createDataFrame([(1, -3), (2, -2), (3, 0), (4, 1), (5, 4), (6, None), (7, -2147483647)],
                                 "seq long, n int")
    tagged = numbers.tag_parity(nums)
    assert _rows(numbers.branch(tagged, "even"), "n") == [(-2,), (0,), (4,)]
    assert _rows(numbers.branch(tagged, "odd"), "n") == [(-2147483647,), (-3,), (1,)]


def test_people_counts(spark):
    base = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(1, base, "1", "Ari", "Stone", "Male"), (2, base, "2", "Bo", "Reed", "FEMALE"),
            (3, base + dt.timedelta(seconds=1), "3", "Ari", "Wood", "female"),
            (4, base + dt.timedelta(seconds=3), "4", "Cy", "Hill", "other"),
            (5, base, "5", None, "Moss", " male")]
    df = spark.createDataFrame(rows, "seq long, received_at timestamp, person_ref string, first_name string, "
                                     "last_name string, gender string")
    assert _rows(people.running_name_counts(df, 1), "seq", "first_name", "running_count") == [
        (1, "Ari", 1), (2, "Bo", 1), (3, "Ari", 2), (4, "Cy", 1)]
    assert _rows(people.with_gender(df, "male"), "seq") == [(1,)]
    assert _rows(people.with_gender(df, "female"), "seq") == [(2,), (3,)]
    assert _rows(people.gender_counts(df), "gender_class", "people") == [("female", 2), ("male", 1), ("other", 2)]
    got = _rows(people.sliding_name_max(df), "window_start", "first_name", "max_count")
    s = [base + dt.timedelta(seconds=k) for k in (-1, 0, 1, 2, 3)]
    want = [(s[0], "Ari", 1), (s[0], "Bo", 1), (s[1], "Ari", 2), (s[1], "Bo", 1), (s[2], "Ari", 2),
            (s[3], "Cy", 1), (s[4], "Cy", 1)]
    assert [(w.replace(tzinfo=None), n, c) for w, n, c in got] == sorted(
        (w.replace(tzinfo=None), n, c) for w, n, c in want)


def test_block_sums(spark):
    rows = [(i, 1, v) for i, v in enumerate(range(1, 26))] + [(100 + i, 2, v) for i, v in enumerate(range(1, 10))]
    df = spark.createDataFrame(rows, "seq long, series_id long, reading long")
    assert _rows(series.series_blocks(df, bucket_width=4), "series_id", "block_no", "block_sum") == [
        (1, 1, 55), (1, 2, 155)]
    assert _rows(series.series_blocks(df, size=3), "series_id", "block_sum") == sorted(
        [(1, 6), (1, 15), (1, 24), (1, 33), (1, 42), (1, 51), (1, 60), (1, 69), (2, 6), (2, 15), (2, 24)])


CLICKS = [
    (1, "u1,n1,192.0.2.1,DE,a.example,5"),
    (2, "u1,n1,192.0.2.1,DE,a.example,5"),
    (3, "u1,n1,192.0.2.1,DE,a.example,7"),
    (4, "u2,n1,192.0.2.2,US,a.example,9"),
    (5, "u3,n2,192.0.2.3,us,b.example,4"),
    (10, "u4,n2,192.0.2.4,FR,a.example,8"),
]


@pytest.fixture(scope="module")
def clicks(spark):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, epoch + dt.timedelta(seconds=ts), epoch + dt.timedelta(seconds=ts), line)
            for i, (ts, line) in enumerate(CLICKS)]
    rows.append((7, epoch + dt.timedelta(seconds=11), None, "u5,n3,192.0.2.5"))  # too few fields
    return spark.createDataFrame(rows, "seq long, received_at timestamp, sent_at timestamp, line string")


def _w(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def _naive(rows):
    return sorted(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows)


def test_click_windows(clicks):
    assert _naive(_rows(visits.per_site_window(clicks, "10 seconds"), "window_start", "website", "visits")) == [
        (_w(0), "a.example", 3), (_w(0), "b.example", 1), (_w(10), "a.example", 1)]
    assert _naive(_rows(visits.site_window_extreme(clicks, True, "10 seconds", "20 seconds"), "website",
                        "max_visits")) == [("a.example", 3), ("b.example", 1)]
    assert _naive(_rows(visits.site_window_extreme(clicks, False, "10 seconds", "20 seconds"), "website",
                        "min_visits")) == [("a.example", 1), ("b.example", 1)]
    assert _naive(_rows(visits.avg_time_window(clicks, "10 seconds"), "window_start", "website", "avg_time")) == [
        (_w(0), "a.example", 5), (_w(0), "b.example", 4), (_w(10), "a.example", 8)]
    assert _naive(_rows(visits.window_leader(clicks, True, "10 seconds"), "window_start", "website")) == [
        (_w(0), "a.example"), (_w(10), "a.example")]
    assert _naive(_rows(visits.window_leader(clicks, False, "10 seconds"), "window_start", "website")) == [
        (_w(0), "b.example"), (_w(10), "a.example")]


@pytest.mark.parametrize("width", [1, 1 << 22])
def test_click_running_distinct(clicks, width):
    assert _rows(visits.running_distinct_lines(clicks, width), "seq", "website", "distinct_lines") == [
        (1, "a.example", 1), (2, "a.example", 1), (3, "a.example", 2), (5, "b.example", 1), (6, "a.example", 3)]
    assert _rows(visits.running_distinct_users(clicks, width), "seq", "distinct_users") == [
        (1, 1), (2, 1), (3, 1), (5, 1), (6, 2)]
    assert _rows(visits.running_distinct_users_approx(clicks, bucket_width=width), "seq", "users_estimate") == [
        (1, 1), (2, 1), (3, 1), (5, 1), (6, 2)]


def test_typed_visits_quarantine(clicks):
    typed, bad = visits.typed_visits(clicks)
    assert typed.count() == 6 and _rows(bad, "seq") == [(7,)]
