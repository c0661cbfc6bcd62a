"""Waiting times on a few posts, worked out by hand."""

import datetime as dt

from tessera.plans.backlog import waiting_curve


def test_questions_that_still_wait_count_for_the_days_seen(spark):
    day = lambda n: None if n is None else dt.date(2024, 1, 1) + dt.timedelta(n)
    asked = [(1, 0), (1, 3), (2, 0), (3, 0), (4, 6), (5, 10), (6, None), (7, 0), (8, 1)]
    answered = [(1, 2), (1, 2), (1, 9), (2, -5), (3, 400), (7, None), (99, 1), (None, 1), (8, 3)]
    questions = spark.createDataFrame([(i, day(n)) for i, n in asked], "Id long, CreationDate date")
    answers = spark.createDataFrame([(i, day(n)) for i, n in answered], "ParentId long, CreationDate date")
    rows = [tuple(r) for r in waiting_curve(questions, answers).orderBy("days").collect()]
    # 2 was answered before it was asked, 5 was asked on the last day, 3 was answered after it; 6 and 7 have no dates.
    assert [r[:4] for r in rows] == [(0, 6, 1, 1), (2, 4, 2, 0), (4, 2, 0, 1), (10, 1, 0, 1)]
    assert [round(r[4], 9) for r in rows] == [round(x, 9) for x in (5 / 6, 5 / 12, 5 / 12, 5 / 12)]


def test_share_is_zero_once_everyone_has_an_answer(spark):
    posts = lambda name, days: spark.createDataFrame([(i, dt.date(2024, 1, d)) for i, d in enumerate(days)], f"{name} long, CreationDate date")
    rows = waiting_curve(posts("Id", [1, 1, 9]), posts("ParentId", [2, 5, 9])).orderBy("days").collect()
    assert [(r["days"], round(r["waiting_share"], 9)) for r in rows] == [(0, round(2 / 3, 9)), (1, round(1 / 3, 9)), (4, 0.0)]
    assert waiting_curve(posts("Id", [1]).where("false"), posts("ParentId", [1])).collect() == []
