"""HTTP-style sources over local file URLs: a good and a missing source, no server involved."""

import os

from tessera.sources.http import check_sources, fetch_text


def test_fetch_and_check_good_and_missing(spark, scratch):
    good = os.path.join(scratch, "users.json")
    with open(good, "w", encoding="utf-8") as handle:
        handle.write('{"results": []}')
    urls = [(1, f"file://{good}"), (2, f"file://{scratch}/missing.json"), (3, None)]
    df = spark.createDataFrame(urls, "id int, url string")
    got = {r.id: (r.status, r.body, r.error) for r in fetch_text(df, "url").collect()}
    assert got[1] == (200, '{"results": []}', None)
    assert got[2][1] is None and got[2][2] == "URLError"
    assert got[3] == (None, None, "no url")
    avail = {r.id: r.available for r in check_sources(df, "url").collect()}
    assert avail == {1: True, 2: False, 3: False}


def test_capped_fetch_keeps_every_row(spark, scratch):
    good = os.path.join(scratch, "ok.json")
    with open(good, "w", encoding="utf-8") as handle:
        handle.write("{}")
    df = spark.createDataFrame([(i, f"file://{good}") for i in range(50)], "id int, url string")
    got = fetch_text(df, "url", threads=2, max_tasks=3)
    assert got.rdd.getNumPartitions() == 3
    assert sorted(r.id for r in got.where("status = 200").collect()) == list(range(50))


def test_users_from_get_to_table(spark, scratch):
    """Users and addresses are made up for the test."""
    import json

    import pytest

    from tessera.plans.users import SourceUnavailable, fetch_and_load_users

    def user(email):
        name = {"first": "f", "last": "l"}
        return {"results": [{"name": name, "location": {"country": "c"}, "login": {"username": "u", "password": "p"}, "email": email}]}

    for i, body in enumerate([user("a@example.com"), user("b@example.com"), {"results": []}]):
        with open(f"{scratch}/{i}.json", "w", encoding="utf-8") as handle:
            json.dump(body, handle)
    requests = spark.createDataFrame([(i, f"file://{scratch}/{i}.json") for i in range(4)], "response_id bigint, url string")
    outcomes, rejected = fetch_and_load_users(requests.union(requests), f"{scratch}/users")
    assert sorted(tuple(r) for r in outcomes.collect()) == [
        (0, "loaded", "a@example.com"), (1, "loaded", "b@example.com"), (2, "rejected", None), (3, "failed", None)
    ]
    assert [r.response_id for r in rejected.collect()] == [2]
    assert spark.read.parquet(f"{scratch}/users").count() == 2
    again, _ = fetch_and_load_users(requests, f"{scratch}/users")
    assert again.where("outcome = 'loaded'").count() == 0 and spark.read.parquet(f"{scratch}/users").count() == 2
    with pytest.raises(SourceUnavailable):
        fetch_and_load_users(requests.where("response_id = 3"), f"{scratch}/users")
