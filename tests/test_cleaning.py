"""Cleaning of markers, integers and dates on hand-written values, odd ones included (all made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.cleaning import clean_answers, clean_questions, date_from_text, int_from_text, null_sentinel
from tessera.functions.dates import weekday_index, weekday_name


def test_int_from_text(spark):
    cases = {
        "12": 12, " 12 ": 12, "+5": 5, "-3": -3, "007": 7,
        "NA": None, "na": None, "": None, "3000000000": None, "12.7": None, "1e3": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", int_from_text("s").alias("v")).collect()}
    assert got == cases


def test_date_from_text_keeps_written_day(spark):
    cases = {
        "2008-08-01T23:57:07Z": dt.date(2008, 8, 1),
        "2008-08-01T23:57:07-08:00": dt.date(2008, 8, 1),
        "2008-08-01T00:30:00+07:00": dt.date(2008, 8, 1),
        "2018-07-04": dt.date(2018, 7, 4),
        "2018-07-04 10:00": dt.date(2018, 7, 4),
        "2016-02-30T10:00:00Z": None,
        "2018-02-29": None,
        "03/14/2017 09:26": None,
        "2008": None,
        "NA": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", date_from_text("s").alias("d")).collect()}
    assert got == cases


def test_null_sentinel_only_exact_marker_and_only_text(spark):
    df = spark.createDataFrame([("NA", 1), ("na", 2), (" NA", 3), ("", 4), (None, 5)], "s string, n int")
    out = null_sentinel(df, ["s", "n"]).orderBy("n").collect()
    assert [r.s for r in out] == [None, "na", " NA", "", None]
    assert [r.n for r in out] == [1, 2, 3, 4, 5]


def test_clean_questions_and_answers_schema(spark):
    q = spark.createDataFrame(
        [("x1", 1, "NA", "2020-01-02T03:04:05Z", "NA", 3, "t", "b"), ("x2", 1, " 7", "bad", "2020-02-30", None, None, "")],
        "_id string, Id bigint, OwnerUserId string, CreationDate string, ClosedDate string, Score int, Title string, Body string",
    )
    out = clean_questions(q)
    assert out.columns == ["Id", "OwnerUserId", "CreationDate", "ClosedDate", "Score", "Title", "Body"]
    assert dict(out.dtypes)["OwnerUserId"] == "int" and dict(out.dtypes)["ClosedDate"] == "date"
    rows = out.collect()
    assert rows[0].OwnerUserId is None and rows[0].CreationDate == dt.date(2020, 1, 2)
    assert rows[1].OwnerUserId == 7 and rows[1].CreationDate is None and rows[1].Body == ""
    a = spark.createDataFrame([(5, "NA", "2021-03-04", 1, 2, "x")], "Id bigint, OwnerUserId string, CreationDate string, ParentId bigint, Score int, Body string")
    assert clean_answers(a).columns == ["Id", "OwnerUserId", "CreationDate", "ParentId", "Score", "Body"]


def test_weekday_of_a_week_and_null(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 8)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(weekday_name("d").alias("n"), weekday_index("d").alias("i")).collect()
    assert [r.n for r in got] == ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday", None]
    assert [r.i for r in got] == [0, 1, 2, 3, 4, 5, 6, None]


def test_weekday_ignores_session_zone_for_local_timestamps(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "ts timestamp_ntz")
    assert df.select(weekday_name(F.col("ts"))).first()[0] == "monday"


def test_a_last_newline_is_not_ignored(spark):
    from tessera.functions.cleaning import date_from_text, int_from_text

    df = spark.createDataFrame([("12\n", "2018-07-04\n")], "n string, d string")
    assert df.select(int_from_text("n"), date_from_text("d")).first() == (None, None)
