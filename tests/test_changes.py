"""The change log of question files against a plain reading, and the users table across runs."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from tessera.plans.changes import question_change_log
from tessera.plans.users import newest_details, upsert_users
from tessera.sinks.tables import current_rows, replace_rows


def _expected(spark, folder):
    """Changes per good fetch, and the Ids of each file's last one."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    files = {m.file_id for m in read("file_manifest") if m.file_name == "Questions.csv"}
    last, out = {}, set()
    for f in sorted(read("refresh_fetches"), key=lambda f: (f.fetched_at, f.fetch_id)):
        if f.file_id in files and f.http_status == 200 and f.content and not (f.content_type or "").lower().startswith("text/html"):
            now = {}
            for r in csv.DictReader(io.StringIO(bytes(f.content).decode(), newline="")):
                if r["Id"]:
                    now.setdefault(int(r["Id"]), set()).add(frozenset((k, v) for k, v in r.items() if v))
            before = last.get(f.file_id, {})
            out |= {(f.fetch_id, i, "added") for i in now.keys() - before.keys()} | {(f.fetch_id, i, "removed") for i in before.keys() - now.keys()}
            out |= {(f.fetch_id, i, "changed") for i in now.keys() & before.keys() if now[i] != before[i]}
            last[f.file_id] = now
    return out


def _middle(rows, name):
    return sorted(r[name] for r in rows.select(name).collect())[rows.count() // 2]


@pytest.mark.parametrize("scale", ["sf", "odd"])
def test_each_fetch_is_logged_once(spark, scratch, request, scale):
    folder, log = request.getfixturevalue(scale), f"{scratch}/log"
    expected = _expected(spark, folder)
    assert {c for _, _, c in expected} >= {"added", "changed"}
    for _ in range(2):
        assert sorted(tuple(r) for r in question_change_log(spark, folder, log).collect()) == sorted(expected)


def test_log_grows_with_new_fetches(spark, scratch, sf):
    spark.read.parquet(f"{sf}/file_manifest.parquet").write.parquet(f"{scratch}/file_manifest.parquet")
    fetches = spark.read.parquet(f"{sf}/refresh_fetches.parquet")
    middle = _middle(fetches, "fetched_at")
    for part in (fetches.where(F.col("fetched_at") <= middle), fetches.where(F.col("fetched_at") > middle)):
        part.write.mode("append").parquet(f"{scratch}/refresh_fetches.parquet")
        found = question_change_log(spark, scratch, f"{scratch}/log").collect()
    assert {tuple(r) for r in found} == _expected(spark, sf) and len(found) == len(set(found))


def test_users_keep_their_newest_details_across_runs(spark, scratch, sf):
    """A response that lands in a later run than a newer one does not undo it."""
    payloads = spark.read.parquet(f"{sf}/user_payloads.parquet")
    spark.read.parquet(f"{sf}/stored_users.parquet").write.parquet(f"{scratch}/stored_users.parquet")
    middle = _middle(payloads, "requested_at")
    for part in (payloads.where(F.col("requested_at") > middle), payloads.where(F.col("requested_at") <= middle)):
        part.write.mode("overwrite").parquet(f"{scratch}/user_payloads.parquet")
        found = upsert_users(spark, scratch, f"{scratch}/users").collect()
    assert sorted(found) == sorted(upsert_users(spark, sf).collect())
    assert sorted(upsert_users(spark, scratch, f"{scratch}/users").collect()) == sorted(found)


def test_ties_and_users_without_a_response(spark):
    rows = [("a", "old", None, None), ("a", "new", 5, 1), ("a", "newer", 5, 2), ("b", "kept", None, None), ("A", "apart", 9, 9)]
    users = spark.createDataFrame(rows, "email string, country string, requested_at int, response_id int")
    assert {(r["email"], r["country"]) for r in newest_details(users).collect()} == {("a", "newer"), ("b", "kept"), ("A", "apart")}


def test_a_failed_replacement_leaves_the_table(spark, scratch):
    table = f"{scratch}/table"
    assert current_rows(spark, table) is None
    replace_rows(spark.range(3), table)
    with pytest.raises(Exception, match="broken"):
        replace_rows(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")), table)
    assert current_rows(spark, table).count() == 3
    replace_rows(current_rows(spark, table).where("id > 0"), table)
    assert sorted(r["id"] for r in current_rows(spark, table).collect()) == [1, 2]
