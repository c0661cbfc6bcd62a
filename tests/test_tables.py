"""Key checks and all-or-nothing appends to the users table. Emails are made up for the test."""

import pytest

from tessera.operators.quality import check_key
from tessera.schemas import USER_COLUMNS, USERS
from tessera.sinks.tables import AppendRejected, append_table, ensure_table



def test_check_key_flags(spark):
    stored = spark.createDataFrame([("a@example.com",)], "email string")
    batch = spark.createDataFrame(
        [(1, "a@example.com"), (2, "A@example.com"), (3, "b@example.com"), (4, "b@example.com"), (5, "c@example.com"), (6, None)],
        "id int, email string",
    )
    got = {r.id: (r.duplicate_in_batch, r.exists_in_target) for r in check_key(batch, "email", stored).collect()}
    assert got == {1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False), 5: (False, False), 6: (False, False)}


def test_append_all_or_nothing(spark, scratch):
    path = f"{scratch}/users"
    assert ensure_table(spark, path, USERS)
    spark.createDataFrame([("f", "l", "c", "u", "p", "a@example.com")], spark.read.parquet(path).schema).write.mode("append").parquet(path)
    bad = spark.createDataFrame(
        [("f", "l", "c", "u", "p", e) for e in ["a@example.com", "A@example.com", "b@example.com", "b@example.com", "c@example.com"]]
        + [("f", "l", "c", "u", "p", None)],
        ", ".join(f"{c} string" for c in USER_COLUMNS),
    )
    with pytest.raises(AppendRejected) as err:
        append_table(spark, bad, path, USER_COLUMNS, "email")
    assert err.value.counts["existing_keys"] == 1 and err.value.counts["duplicate_keys"] == 2
    assert "example.com" not in str(err.value)
    assert spark.read.parquet(path).count() == 1
    good = bad.where("email in ('A@example.com', 'c@example.com')")
    assert append_table(spark, good, path, USER_COLUMNS, "email") == 2
    assert sorted(r.email for r in spark.read.parquet(path).collect()) == ["A@example.com", "a@example.com", "c@example.com"]
    with pytest.raises(AppendRejected):
        append_table(spark, good, path, USER_COLUMNS, "email")
    assert spark.read.parquet(path).count() == 3


def test_ensure_table_keeps_rows(spark, scratch):
    path = f"{scratch}/users"
    assert ensure_table(spark, path, USERS)
    spark.createDataFrame([("f", "l", "c", "u", "p", "x@example.com")], spark.read.parquet(path).schema).write.mode("append").parquet(path)
    assert not ensure_table(spark, path, USERS)
    assert spark.read.parquet(path).columns == USER_COLUMNS
    assert spark.read.parquet(path).count() == 1


def _responses(spark, emails):
    """Flattened-ready responses; the names and emails are made up for the test."""
    import json

    from tessera.functions.payloads import parse_payloads

    bodies = []
    for e in emails:
        user = {"name": {"first": "F", "last": "L"}, "location": {"country": "C"},
                "login": {"username": "u", "password": "p"}, "email": e}
        bodies.append(json.dumps({"results": [user]}))
    df = spark.createDataFrame(list(enumerate(bodies)), "response_id bigint, body string")
    return parse_payloads(df, "body")


BATCH = ["a@example.com", "A@example.com", "b@example.com", "b@example.com", "c@example.com", None]


def _target_with_one_row(spark, path):
    ensure_table(spark, path, USERS)
    spark.createDataFrame([("f", "l", "c", "u", "p", "a@example.com")], spark.read.parquet(path).schema).write.mode("append").parquet(path)


def test_ingest_fail_mode_writes_nothing(spark, scratch):
    from tessera.plans.users import ingest_users

    _target_with_one_row(spark, f"{scratch}/users")
    with pytest.raises(AppendRejected):
        ingest_users(spark, _responses(spark, BATCH), f"{scratch}/users", f"{scratch}/work", on_error="fail")
    assert spark.read.parquet(f"{scratch}/users").count() == 1


def test_ingest_quarantine_mode_loads_good_rows(spark, scratch):
    from tessera.plans.users import ingest_users

    _target_with_one_row(spark, f"{scratch}/users")
    accepted, rejected = ingest_users(spark, _responses(spark, BATCH), f"{scratch}/users", f"{scratch}/work")
    assert sorted(r.email for r in spark.read.parquet(f"{scratch}/users").collect()) == [
        "A@example.com", "a@example.com", "c@example.com"]
    assert rejected.count() == 4 and accepted.count() == 2


def test_jdbc_table_with_embedded_database(spark):
    """An in-process Derby database: no server and no port; emails are made up for the test."""
    import uuid

    from tessera.sinks.tables import JdbcTable, read_target

    target = JdbcTable(
        f"jdbc:derby:memory:tessera{uuid.uuid4().hex[:8]};create=true",
        "USERS",
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )
    assert ensure_table(spark, target, USERS)
    assert not ensure_table(spark, target, USERS)
    batch = spark.createDataFrame(
        [("f", "l", "c", "u", "p", "a@example.com"), ("g", "", "c, d", "v", "q", "A@example.com")],
        ", ".join(f"{c} string" for c in USER_COLUMNS),
    )
    assert append_table(spark, batch, target, USER_COLUMNS, "email") == 2
    with pytest.raises(AppendRejected):
        append_table(spark, batch.limit(1), target, USER_COLUMNS, "email")
    rows = sorted(tuple(r) for r in read_target(spark, target).collect())
    assert rows == [("f", "l", "c", "u", "p", "a@example.com"), ("g", "", "c, d", "v", "q", "A@example.com")]


def test_user_ingest_into_a_jdbc_table(spark, data_root):
    """The whole user job against an in-process Derby users table."""
    import os
    import uuid

    from tessera.plans.users import user_ingest
    from tessera.sinks.tables import JdbcTable, read_target

    folder = os.path.join(data_root, "sf0.001")
    target = JdbcTable(f"jdbc:derby:memory:tessera{uuid.uuid4().hex[:8]};create=true", "USERS",
                       {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    ensure_table(spark, target, USERS)
    spark.read.parquet(os.path.join(folder, "stored_users.parquet")).write.jdbc(
        target.url, target.table, mode="append", properties=target.properties)
    accepted = user_ingest(spark, folder, target=target)
    stored = spark.read.parquet(os.path.join(folder, "stored_users.parquet")).count()
    assert read_target(spark, target).count() == stored + accepted.count()


def test_an_unreadable_table_is_not_taken_for_a_missing_one(spark, scratch):
    import os

    from tessera.sinks.tables import table_exists

    os.makedirs(f"{scratch}/empty")
    os.makedirs(f"{scratch}/damaged")
    with open(f"{scratch}/damaged/part-0.parquet", "w") as handle:
        handle.write("deliberately not a Parquet file")
    assert not table_exists(spark, f"{scratch}/none")
    assert not table_exists(spark, f"{scratch}/empty")
    with pytest.raises(Exception):
        table_exists(spark, f"{scratch}/damaged")
