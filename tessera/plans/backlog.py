"""What readers and moderators of the posts look at: best answers, and questions still waiting for one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import clean_answers, clean_questions
from tessera.operators.joins import child_keys
from tessera.plans.qa import DATE_SQL
from tessera.session import read_table


def unanswered_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month in which questions were asked: how many there were and the share without any answer.

    A repeated question counts once, in the month of its earliest readable
    date; questions without one share a row with a null month.
    """
    questions = clean_questions(read_table(spark, folder, "questions"))
    asked = questions.groupBy("Id").agg(F.trunc(F.min("CreationDate"), "month").alias("month"))
    answered = child_keys(read_table(spark, folder, "answers"))
    joined = asked.join(answered, F.col("Id") == F.col("ParentId"), "left")
    counts = joined.groupBy("month").agg(F.count(F.lit(1)).alias("questions"), F.count_if(F.col("ParentId").isNull()).alias("unanswered"))
    return counts.withColumn("unanswered_rate", F.col("unanswered") / F.col("questions"))


def best_answer_per_question(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-scored answer of each answered question, with its text.

    A missing score ranks last; ties go to the lower answer id, then to the
    text that sorts first. Each task keeps one answer per question before
    anything is shuffled, so a heavily answered question costs no more than
    any other.
    """
    answers = read_table(spark, folder, "answers").where("ParentId IS NOT NULL")
    # The smallest of these is the best answer; false sorts before true.
    rank = F.struct(
        F.col("Score").isNull().alias("unscored"),
        (-F.col("Score").cast("bigint")).alias("below"),
        F.col("Id").alias("answer_id"),
        F.col("Body").isNull().alias("empty"),
        F.col("Body").alias("body"),
    )
    best = answers.groupBy("ParentId").agg(F.min(rank).alias("best"))
    known = read_table(spark, folder, "questions").select("Id").distinct()
    return best.join(known, F.col("ParentId") == F.col("Id"), "left_semi").select(
        F.col("ParentId").alias("Id"), "best.answer_id", (-F.col("best.below")).cast("int").alias("score"), "best.body"
    )


def open_questions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, without gaps: questions asked, questions closed, and those open at its end.

    A repeated question counts once, with its earliest readable dates. One
    without a creation date is left out; one closed before its creation
    counts as closed on the day it was created.
    """
    questions = clean_questions(read_table(spark, folder, "questions"))
    dated = questions.groupBy("Id").agg(F.min("CreationDate").alias("created"), F.min("ClosedDate").alias("closed")).where("created IS NOT NULL")
    closed = F.when(F.col("closed").isNotNull(), F.greatest("created", "closed"))
    event = lambda day, asked: F.struct(F.trunc(day, "month").alias("month"), F.lit(asked).alias("asked"))
    events = dated.select(F.inline(F.array(event(F.col("created"), True), event(closed, False)))).where("month IS NOT NULL")
    busy = events.groupBy("month").agg(F.count_if("asked").alias("asked"), F.count_if(~F.col("asked")).alias("closed"))
    # One row per calendar month is left, so the windows are small whatever the number of questions.
    order = Window.orderBy("month")
    running = busy.withColumns(
        {
            "open_at_end": F.sum(F.col("asked") - F.col("closed")).over(order),
            "until": F.coalesce(F.add_months(F.lead("month").over(order), -1), F.col("month")),
        }
    )
    months = running.select("*", F.explode(F.expr("sequence(month, until, INTERVAL 1 MONTH)")).alias("each"))
    in_month = lambda count: F.when(F.col("each") == F.col("month"), F.col(count)).otherwise(0).alias(count)
    return months.select(F.col("each").alias("month"), in_month("asked"), in_month("closed"), "open_at_end")


def waiting_curve(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Share of questions still without an answer after each number of days, also counting those that still wait.

    The median of answered questions alone flatters a site that leaves many
    open. Here an unanswered question counts for the days it has been seen
    waiting (a Kaplan-Meier estimate). The last day seen is the one on which
    the newest question was asked; what is dated later has not happened yet.

    Takes cleaned posts. Per day with an event: questions still waiting before
    it, those answered on it, those last seen waiting then, and the share of
    all questions that wait longer. An answer dated before its question counts
    for day 0. Left out are questions without a date, and those whose answers
    all lack one, because how long they waited is unknown.
    """
    asked = questions.groupBy("Id").agg(F.min("CreationDate").alias("asked")).where("asked IS NOT NULL")
    first = answers.where("ParentId IS NOT NULL").groupBy("ParentId").agg(F.min("CreationDate").alias("answered"))
    last = asked.agg(F.max("asked").alias("last"))  # one row
    known = asked.join(first, F.col("Id") == F.col("ParentId"), "left").where("ParentId IS NULL OR answered IS NOT NULL")
    seen = known.join(F.broadcast(last)).withColumn("in_time", F.coalesce(F.col("answered") <= F.col("last"), F.lit(False)))
    until = F.when(F.col("in_time"), F.greatest("answered", "asked")).otherwise(F.col("last"))
    per_day = seen.groupBy(F.datediff(until, "asked").alias("days")).agg(
        F.count_if("in_time").alias("answered"), F.count_if(~F.col("in_time")).alias("still_waiting")
    )
    # One row per number of days is left, so the windows are small whatever the number of questions.
    later, earlier = Window.orderBy(F.desc("days")), Window.orderBy("days")
    counted = per_day.withColumn("waiting_before", F.sum(F.col("answered") + F.col("still_waiting")).over(later))
    stays = F.col("waiting_before") - F.col("answered")
    # Only the last day can answer everyone who waits; the logarithm is null there.
    share = F.when(stays == 0, 0.0).otherwise(F.exp(F.sum(F.ln(stays / F.col("waiting_before"))).over(earlier)))
    return counted.select("days", "waiting_before", "answered", "still_waiting", share.alias("waiting_share"))


def answer_waiting_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How long the questions of ``folder`` wait for their first answer; see ``waiting_curve``."""
    return waiting_curve(clean_questions(read_table(spark, folder, "questions")), clean_answers(read_table(spark, folder, "answers")))


# Reference SQL (DuckDB) for these jobs.

UNANSWERED_RATE_BY_MONTH_SQL = f"""
WITH q AS (SELECT Id, min({DATE_SQL.format(c='CreationDate')}) AS d FROM questions GROUP BY Id)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS BIGINT) AS questions,
       CAST(count(*) FILTER (WHERE NOT answered) AS BIGINT) AS unanswered,
       count(*) FILTER (WHERE NOT answered) / count(*) AS unanswered_rate
FROM (SELECT d, EXISTS (SELECT 1 FROM answers a WHERE a.ParentId = q.Id) AS answered FROM q)
GROUP BY 1
"""

BEST_ANSWER_PER_QUESTION_SQL = """
SELECT ParentId AS Id, Id AS answer_id, Score AS score, Body AS body
FROM answers WHERE ParentId IN (SELECT Id FROM questions)
QUALIFY row_number() OVER (PARTITION BY ParentId ORDER BY Score DESC NULLS LAST, Id, Body NULLS LAST) = 1
"""

OPEN_QUESTIONS_BY_MONTH_SQL = f"""
WITH d AS (SELECT min({DATE_SQL.format(c='CreationDate')}) AS created, min({DATE_SQL.format(c='ClosedDate')}) AS closed
           FROM questions GROUP BY Id),
q AS (SELECT created, CASE WHEN closed IS NOT NULL THEN greatest(created, closed) END AS closed FROM d WHERE created IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(created) FROM q)),
             (SELECT greatest(max(created), max(closed)) FROM q), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT month, CAST((SELECT count(*) FROM q WHERE date_trunc('month', created) = month) AS BIGINT) AS asked,
       CAST((SELECT count(*) FROM q WHERE date_trunc('month', closed) = month) AS BIGINT) AS closed,
       CAST((SELECT count(*) FROM q WHERE created < month + INTERVAL 1 MONTH
               AND (closed IS NULL OR closed >= month + INTERVAL 1 MONTH)) AS BIGINT) AS open_at_end
FROM months
"""

ANSWER_WAITING_CURVE_SQL = f"""
WITH q AS (SELECT Id, min({DATE_SQL.format(c='CreationDate')}) AS asked FROM questions GROUP BY Id HAVING asked IS NOT NULL),
a AS (SELECT ParentId, min({DATE_SQL.format(c='CreationDate')}) AS answered FROM answers WHERE ParentId IS NOT NULL GROUP BY ParentId),
e AS (SELECT max(asked) AS last FROM q),
w AS (SELECT coalesce(answered <= last, false) AS done,
             CAST(CASE WHEN answered <= last THEN greatest(answered - asked, 0) ELSE last - asked END AS INTEGER) AS days
      FROM q LEFT JOIN a ON Id = ParentId CROSS JOIN e WHERE ParentId IS NULL OR answered IS NOT NULL),
d AS (SELECT days, count(*) FILTER (WHERE done) AS answered, count(*) FILTER (WHERE NOT done) AS still_waiting FROM w GROUP BY days),
r AS (SELECT *, (SELECT count(*) FROM w WHERE w.days >= d.days) AS waiting_before FROM d)
SELECT days, waiting_before, answered, still_waiting, product(1 - answered / waiting_before) OVER (ORDER BY days) AS waiting_share FROM r
"""
