"""Parsing and flattening of user API payloads. All payload values are made up for the test."""

import json

from pyspark.sql import functions as F

from tessera.functions.payloads import first_record, flatten_record, parse_payloads, payload_records
from tessera.operators.quality import check_not_null
from tessera.schemas import USER_COLUMNS

USER = {
    "name": {"first": "An", "last": "Trần"},
    "location": {"country": "Korea, Republic of"},
    "login": {"username": "an1", "password": "dummy"},
    "email": "an@example.com",
}


def _flat(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "id bigint, body string")
    parsed = parse_payloads(df, "body")
    flat = parsed.select("id", "is_json", "result_count", *flatten_record(first_record("records")))
    return {r.id: r for r in check_not_null(flat, USER_COLUMNS).collect()}


def test_payload_cases(spark):
    second = dict(USER, email="second@example.com")
    no_login = {k: v for k, v in USER.items() if k != "login"}
    bodies = [
        json.dumps({"results": [USER], "info": {"seed": "x"}}, ensure_ascii=False),
        json.dumps({"results": [USER, second]}),
        json.dumps({"results": []}),
        json.dumps({"results": [no_login]}),
        json.dumps({"results": [dict(USER, email=None)]}),
        json.dumps({"results": [dict(USER, name={"first": "", "last": "x"})]}),
        '{"results": [{"name": {"first": "An"',
        None,
        "<html>error</html>",
        json.dumps({"info": {}}),
        json.dumps({"results": [USER]}) + " trailing",
        json.dumps({"results": [USER]}) + " \n",
    ]
    got = _flat(spark, bodies)
    assert got[0].lastname == "Trần" and got[0].country == "Korea, Republic of" and got[0].null_columns == []
    assert got[1].email == "an@example.com" and got[1].result_count == 2
    assert got[2].null_columns == USER_COLUMNS and got[2].result_count == 0
    assert got[3].null_columns == ["username", "password"]
    assert got[4].null_columns == ["email"]
    assert got[5].firstname == "" and got[5].null_columns == []
    assert [got[i].is_json for i in (6, 7, 8)] == [False, False, False]
    assert got[9].is_json and got[9].result_count is None and got[9].null_columns == USER_COLUMNS
    assert not got[10].is_json and got[11].is_json


def test_unicode_escapes_are_decoded(spark):
    body = json.dumps({"results": [dict(USER, name={"first": "Đức", "last": "Lê"})]}, ensure_ascii=True)
    assert "\\u" in body
    assert _flat(spark, [body])[0].firstname == "Đức"


def test_all_records_with_positions(spark):
    second = dict(USER, email="b@example.com")
    df = spark.createDataFrame([(1, json.dumps({"results": [USER, second]})), (2, json.dumps({"results": []}))], "id bigint, body string")
    rows = payload_records(parse_payloads(df, "body"), ["id"]).collect()
    assert [(r.id, r.position, r.email) for r in rows] == [(1, 0, "an@example.com"), (1, 1, "b@example.com")]


def test_fail_mode_raises_on_bad_body(spark):
    import pytest

    df = spark.createDataFrame([(1, "not json")], "id bigint, body string")
    with pytest.raises(Exception) as err:
        parse_payloads(df, "body", on_error="fail").select(F.col("is_json")).collect()
    assert "not json" not in str(err.value).split("holds a value")[0][-200:]


def test_generic_flatten_by_dotted_paths(spark):
    from tessera.functions.payloads import flatten

    df = spark.createDataFrame([(1, json.dumps({"results": [USER]}))], "id bigint, body string")
    rec = parse_payloads(df, "body").select("id", first_record("records").alias("r"))
    out = flatten(rec, {"first": "r.name.first", "country": "r.location.country", "nope": "r.login.username"}, keep=["id"])
    assert [tuple(x) for x in out.collect()] == [(1, "An", "Korea, Republic of", "an1")]


def test_records_first_or_all(spark):
    from tessera.functions.payloads import records

    second = dict(USER, email="b@example.com")
    df = spark.createDataFrame(
        [(1, json.dumps({"results": [USER, second]})), (2, json.dumps({"results": []}))], "id bigint, body string"
    )
    parsed = parse_payloads(df, "body").select("id", "records")
    first = {r.id: (r.record.email if r.record else None) for r in records(parsed).collect()}
    assert first == {1: "an@example.com", 2: None}
    every = [(r.id, r.position, r.record.email) for r in records(parsed, take="all").collect()]
    assert every == [(1, 0, "an@example.com"), (1, 1, "b@example.com")]


def test_only_whole_objects_and_arrays_count(spark):
    """Bodies broken on purpose."""
    from tessera.functions.payloads import parse_payloads

    cases = {
        '{"results":[{"email":"x@y"}]} ': (True, 1, ["x@y"]),
        '{"results":{"email":"x@y"}}': (True, None, None),
        '{"results":"[1,2]"}': (True, None, None),
        '{"results":["x",{"email":"y"}]}': (True, 2, [None, "y"]),
        '{"a":1} {"b":2}': (False, None, None),
        '{"a":1},{"b":2}': (False, None, None),
        '{"a":1} junk}': (False, None, None),
        "{'a':1}": (False, None, None),
    }
    df = spark.createDataFrame([(b,) for b in cases], "body string")
    for r in parse_payloads(df).collect():
        emails = None if r["records"] is None else [x and x["email"] for x in r["records"]]
        assert (r["is_json"], r["result_count"], emails) == cases[r["body"]], r["body"]
