"""A hot key holding a third of all child rows: results stay whole when adaptive
execution splits it, and approximate quantiles keep their rank bound."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import counting, joins
from tessera.operators.quality import check_key
from tessera.plans import qa

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _hot_tables(spark, n_questions=200, n_answers=6000):
    q = spark.range(1, n_questions + 1).select(F.col("id").alias("Id")).unionByName(
        spark.createDataFrame([(7,)], "Id bigint")
    )
    a = spark.range(n_answers).select(
        (F.col("id") + 1000).alias("Id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % (n_questions + 5) + 1).cast("bigint").alias("ParentId"),
    )
    return q, a


def test_outer_join_with_a_hot_key_stays_whole(skew_session):
    q, a = _hot_tables(skew_session)
    got = joins.left_join_children(q, a, child_cols={"Id": "answer_id", "ParentId": "ParentId"})
    got_rows = sorted(((r.Id, r.answer_id) for r in got.collect()), key=str)
    qs = [r.Id for r in q.collect()]
    ans = [(r.Id, r.ParentId) for r in a.collect()]
    by_parent = {}
    for aid, pid in ans:
        by_parent.setdefault(pid, []).append(aid)
    expected = []
    for qid in qs:
        expected += [(qid, aid) for aid in by_parent.get(qid, [])] or [(qid, None)]
    assert got_rows == sorted(expected, key=str)
    assert "skew=true" in _final_plan(got)


def _final_plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_orphans_of_a_hot_missing_parent_are_split(skew_session):
    q, a = _hot_tables(skew_session)
    got = joins.orphan_children(q.where("Id > 1"), a)
    assert sorted(r.Id for r in got.collect()) == sorted(r.Id for r in a.collect() if not 1 < r.ParentId <= 200)
    assert "skew=true" in _final_plan(got)


@pytest.mark.parametrize("job, year", [(qa.answers_before_question, 2010), (qa.late_answers, 2014)])
def test_answers_of_a_hot_question_are_split(skew_session, scratch, job, year):
    q, a = _hot_tables(skew_session)
    text = lambda name: F.lit(None).cast("string").alias(name)
    asked = [F.lit("2012-01-01T00:00:00Z").alias("CreationDate"), text("OwnerUserId"), text("ClosedDate"), text("Title"), text("Body")]
    q.select("Id", *asked, F.lit(0).alias("Score")).write.parquet(f"{scratch}/questions.parquet")
    given = [F.lit(f"{year}-01-01T00:00:00Z").alias("CreationDate"), text("OwnerUserId"), text("Body"), F.lit(0).alias("Score")]
    a.select("Id", "ParentId", *given).repartition(16).write.parquet(f"{scratch}/answers.parquet")
    got = job(skew_session, scratch)
    assert len(got.collect()) == a.where("ParentId <= 200").count()
    assert "skew=true" in _final_plan(got)


def test_key_check_with_a_hot_key(skew_session):
    batch = skew_session.range(6000).select("id", F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).otherwise("hot").alias("key"))
    got = check_key(batch, "key", skew_session.createDataFrame([("1",), ("1",), (None,)], "key string"))
    rows = got.collect()
    assert len(rows) == 6000
    assert {r.key for r in rows if r.duplicate_in_batch} == {"hot"} and [r.id for r in rows if r.exists_in_target] == [1]
    assert "skew=true" in _final_plan(got)


def test_counts_with_a_hot_key(skew_session):
    q, a = _hot_tables(skew_session)
    got = {r.Id: r.number_of_answers for r in counting.count_children(q, a, count="matches").collect()}
    assert got[1] == 2000 + sum(1 for i in range(6000) if i % 3 and i % 205 + 1 == 1)
    assert got[7] == 2 * sum(1 for i in range(6000) if i % 3 and i % 205 + 1 == 7)
    assert sum(got.values()) == sum(
        (2 if pid == 7 else 1) for pid in [r.ParentId for r in a.collect()] if pid <= 200
    )


def test_quantiles_within_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = sorted(r.n for r in counting.children_per_distinct_parent(
        spark.read.parquet(f"{folder}/questions.parquet"), spark.read.parquet(f"{folder}/answers.parquet")).collect())
    n = len(exact)
    for row in qa.approx_answer_count_quantiles(spark, folder).collect():
        target = math.ceil(row.p * n)
        ranks = [i + 1 for i, v in enumerate(exact) if v == row.answers]
        assert ranks, "the estimate must be a value present in the data"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_monthly_latency_median_within_rank_bound(spark, data_root):
    from collections import defaultdict

    folder = os.path.join(data_root, "sf0.01")
    by_month = defaultdict(list)
    for r in qa.first_answer_latency(spark, folder).where("days_to_first_answer is not null").collect():
        by_month[r.question_date.replace(day=1)].append(r.days_to_first_answer)
    got = {r.month: (r.answered_questions, r.median_days) for r in qa.answer_latency_by_month(spark, folder).collect()}
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n, median = got[month]
        assert n == len(values) and median in values
        target = math.ceil(0.5 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
