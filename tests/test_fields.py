"""Reading rules for raw text fields, on small made-up values including dirty ones."""

from __future__ import annotations

from tallyflow.functions.fields import (
    comma_fields,
    digits_to_long,
    equals_ignore_case,
    half_up_2dp,
    int_div,
    passengers_or_zero,
    signed_int,
    tuple_text,
    yes_flag,
)


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_comma_fields_drops_only_trailing_empty_fields(spark):
    got = _one(spark, comma_fields("v"), ["a,,b,,", "a,b,\r", "", "u1,n,ip,US,site.test,5"])
    assert got == [["a", "", "b"], ["a", "b", "\r"], [""], ["u1", "n", "ip", "US", "site.test", "5"]]


def test_signed_int_is_strict(spark):
    got = _one(spark, signed_int("v", "int"), ["12", "-7", " 3", "3 ", "12\r", "1.5", "n/a", "", None,
                                               "99999999999", "+4"])
    assert got == [12, -7, None, None, None, None, None, None, None, None, None]


def test_digits_trim_spaces_only(spark):
    got = _one(spark, digits_to_long("v"), [" 2", "3 ", "\t4", "two", "-1", "'null'", "", "0"])
    assert got == [2, 3, None, None, None, None, None, 0]


def test_passengers_sentinel_counts_zero(spark):
    got = _one(spark, passengers_or_zero("v"), ["'null'", "'NULL'", " 'null' ", "5", "two", None, ""])
    assert got == [0, 0, 0, 5, None, None, None]


def test_case_insensitive_flags(spark):
    vals = ["yes", "YES", "Yes", " yes", "no", "NO", None, "maybe"]
    assert _one(spark, equals_ignore_case("v", "yes"), vals) == [True, True, True, False, False, False, False, False]
    assert _one(spark, yes_flag("v"), vals) == [True, True, True, None, False, False, None, None]


def test_half_up_two_decimals(spark):
    df = spark.createDataFrame([(25, 8), (3, 2), (4, 1), (201, 200), (1, 3), (2, 3)], "t long, n long")
    got = [r[0] for r in df.select(half_up_2dp("t", "n")).collect()]
    assert got == ["3.13", "1.50", "4.00", "1.01", "0.33", "0.67"]


def test_int_div_truncates_toward_zero(spark):
    df = spark.createDataFrame([(17, 3), (-7, 2), (7, -2), (5, 0), (9_007_199_254_740_993, 1)], "a long, b long")
    got = [r[0] for r in df.select(int_div("a", "b")).collect()]
    assert got == [5, -3, -3, None, 9_007_199_254_740_993]


def test_tuple_text_prints_nulls(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    assert [r[0] for r in df.select(tuple_text("k", "v")).collect()] == ["(a,1)", "(null,2)"]
