"""Jobs over question and answer posts: cleaning, answer counts and their reports.

Every job reads the ``questions`` and ``answers`` tables of a folder. The
counts are computed with aggregation before joins (see
``tessera.operators.counting``), so the skew of heavily answered questions
never reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import clean_answers as clean_answer_rows
from tessera.functions.cleaning import clean_questions as clean_question_rows
from tessera.functions.cleaning import null_sentinel
from tessera.functions.dates import weekday_index, weekday_name
from tessera.operators import counting, joins, quality
from tessera.schemas import ANSWER_COUNTS_EXPORT, COUNT_EXPORT_NAME
from tessera.session import materialize, read_table, run_dir
from tessera.sinks.csv import checkpoint_sorted, write_csv
from tessera.sources.csv import read_csv

COUNT_NAME = "number_of_answers"


def _questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions")


def _answers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "answers")


def clean_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions with the NA owner nulled, owner as int and both dates as dates."""
    return clean_question_rows(_questions(spark, folder))


def clean_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers with the NA owner nulled, owner as int and the creation date as date."""
    return clean_answer_rows(_answers(spark, folder))


def sentinel_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Questions with the exact text NA nulled in OwnerUserId and ClosedDate; Score (not text) untouched."""
    return null_sentinel(_questions(spark, folder), ["OwnerUserId", "ClosedDate", "Score"])


def answer_counts(spark: SparkSession, folder: str, count: str = "rows") -> DataFrame:
    """Answer count per question id over the cleaned posts, unsorted (see ``count_children``)."""
    questions = clean_question_rows(_questions(spark, folder))
    answers = clean_answer_rows(_answers(spark, folder))
    return counting.count_children(questions, answers, "Id", "ParentId", count=count, name=COUNT_NAME)


def by_id() -> list:
    """Export order: question id ascending, nulls first."""
    return [F.col("Id").asc_nulls_first()]


def export_answer_counts(counts: DataFrame, path: str, single_file: bool = True, presorted: bool = False) -> None:
    """Write the counts as CSV with the published header ``Id,Number of answers``, sorted by Id."""
    named = counts.select("Id", F.col(COUNT_NAME).alias(COUNT_EXPORT_NAME))
    write_csv(named, path, single_file=single_file, order_by=by_id(), presorted=presorted)


def read_answer_counts(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Read exported counts back, naming the count ``number_of_answers``."""
    df = read_csv(spark, path, schema=ANSWER_COUNTS_EXPORT, pattern=pattern)
    return df.withColumnRenamed(COUNT_EXPORT_NAME, COUNT_NAME)


def answers_per_question(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flagship job: answer rows per question after a left outer join, exported as one sorted CSV.

    Counting is by joined rows: an unanswered question counts 1 (its
    null-padded row) and a repeated question id multiplies its count. The counts are sorted in
    parallel and checkpointed; the export (replacing any earlier output in
    ``out``, by default a new folder under the checkpoint root) streams that
    checkpoint into one file, and the rows returned are the checkpoint itself,
    so later steps read them in parallel without recounting.
    """
    out = out or run_dir(spark, "answer-counts")
    ordered = checkpoint_sorted(answer_counts(spark, folder, "rows"), by_id())
    export_answer_counts(ordered, out, single_file=True, presorted=True)
    return ordered


def answer_count_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The true number of answers per question id, 0 for unanswered questions."""
    return answer_counts(spark, folder, "matches")


def preview_answer_counts(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` answer-count rows with the lowest question ids, in id order."""
    return counting.preview(answer_counts(spark, folder, "rows"), n, by_id())


def question_answer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left outer join of questions to answers: question Id, answer_id, ParentId."""
    return joins.left_join_children(
        _questions(spark, folder),
        _answers(spark, folder),
        child_cols={"Id": "answer_id", "ParentId": "ParentId"},
    )


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct question ids that no answer points at."""
    return joins.childless_parents(_questions(spark, folder), _answers(spark, folder))


def orphan_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers whose ParentId matches no question: Id, ParentId."""
    return joins.orphan_children(_questions(spark, folder), _answers(spark, folder)).select("Id", "ParentId")


def _per_question(spark: SparkSession, folder: str, name: str = "n") -> DataFrame:
    return counting.children_per_distinct_parent(_questions(spark, folder), _answers(spark, folder), name=name)


def answer_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct questions have each number of answers, 0 included."""
    return counting.count_histogram(_per_question(spark, folder), "n", "questions")


def most_answered_questions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top ``n`` questions by answers, ties to the smaller id: rank, Id, answers."""
    return counting.top_by_count(_per_question(spark, folder, "answers"), "Id", "answers", n)


def approx_answer_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of answers per question, in one pass."""
    return counting.approx_quantiles(_per_question(spark, folder), "n", (0.5, 0.9, 0.99), name="answers")


def approx_distinct_answerers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned answer authors per non-null ParentId (question present or not)."""
    answers = clean_answer_rows(_answers(spark, folder))
    return counting.distinct_per_key(answers, "ParentId", "OwnerUserId", "answerers")


def answers_per_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Answer rows per cleaned author id, null authors in one row."""
    answers = clean_answer_rows(_answers(spark, folder))
    return counting.count_by(answers, "OwnerUserId", "answers")


def duplicate_question_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Question ids stored more than once, with copies and whether all copies are identical."""
    return quality.repeated_keys(_questions(spark, folder), "Id")


def date_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Present, non-NA date texts that cleaning turns into null: table, Id, column, raw text."""
    q = quality.date_failures(_questions(spark, folder), "questions", "Id", ["CreationDate", "ClosedDate"])
    a = quality.date_failures(_answers(spark, folder), "answers", "Id", ["CreationDate"])
    return q.unionByName(a)


def question_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday of each question's cleaned creation date: name and Monday-based index."""
    q = clean_question_rows(_questions(spark, folder))
    return q.select("Id", weekday_name("CreationDate").alias("weekday_name"), weekday_index("CreationDate").alias("weekday_index"))


def answer_counts_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Answer rows per weekday name of the cleaned creation date, null dates in one row."""
    a = clean_answer_rows(_answers(spark, folder)).select(weekday_name("CreationDate").alias("weekday_name"))
    return counting.count_by(a, "weekday_name", "answers")


def first_answer_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct question id: when it was asked, its first answer's date, and the days between.

    Both sides are reduced to one row per question id with a partial
    aggregate before the join, so a heavily answered question costs one row.
    Dates are the cleaned ones; the days are null when either date is.
    """
    q = clean_question_rows(_questions(spark, folder))
    asked = q.groupBy("Id").agg(F.min("CreationDate").alias("question_date"))
    a = clean_answer_rows(_answers(spark, folder)).where(F.col("ParentId").isNotNull())
    first = a.groupBy("ParentId").agg(F.min("CreationDate").alias("first_answer_date"))
    joined = asked.join(first, asked["Id"] == first["ParentId"], "left")
    return joined.select(
        "Id",
        "question_date",
        "first_answer_date",
        F.datediff("first_answer_date", "question_date").alias("days_to_first_answer"),
    )


def answer_latency_by_month(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per month in which questions were asked: answered questions and the median days to a first answer.

    The median is approximate (``percentile_approx``, rank error at most
    1/``accuracy`` of the month's questions): one sketch per month, merged
    across tasks, so a busy month never gathers its values in one task.
    Questions without an answer or a readable date are left out.
    """
    latency = first_answer_latency(spark, folder).where(F.col("days_to_first_answer").isNotNull())
    return latency.groupBy(F.trunc("question_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("answered_questions"),
        F.percentile_approx("days_to_first_answer", 0.5, accuracy).cast("int").alias("median_days"),
    )


def owner_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned author id: questions asked and answers given (null authors in one row).

    Both tables are reduced in one aggregation over their union, so there is
    a single shuffle and no join.
    """
    q = clean_question_rows(_questions(spark, folder)).select(
        "OwnerUserId", F.lit(1).alias("_q"), F.lit(0).alias("_a")
    )
    a = clean_answer_rows(_answers(spark, folder)).select(
        "OwnerUserId", F.lit(0).alias("_q"), F.lit(1).alias("_a")
    )
    return q.unionByName(a).groupBy("OwnerUserId").agg(
        F.sum("_q").cast("bigint").alias("questions"), F.sum("_a").cast("bigint").alias("answers")
    )


def answer_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Answer rows per calendar month of the cleaned creation date; unreadable dates in one null row."""
    a = clean_answer_rows(_answers(spark, folder)).select(F.trunc("CreationDate", "month").alias("month"))
    return counting.count_by(a, "month", "answers")


def duplicate_answer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Answer ids stored more than once, with copies and whether all copies are identical."""
    return quality.repeated_keys(_answers(spark, folder), "Id")


def _answer_and_question_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Answers with their cleaned date and their question's earliest cleaned date.

    The question side is reduced to one row per id and stored first. In the
    inner join with the answers it is then a plain table: small enough it is
    broadcast, otherwise adaptive execution can split a heavily answered question.
    """
    q = clean_question_rows(_questions(spark, folder))
    first_asked = q.groupBy("Id").agg(F.min("CreationDate").alias("question_date"))
    first_asked = materialize(first_asked, run_dir(spark, "question-dates"))
    a = clean_answer_rows(_answers(spark, folder)).select(
        F.col("Id").alias("answer_id"), "ParentId", F.col("CreationDate").alias("answer_date")
    )
    joined = a.join(first_asked, a["ParentId"] == first_asked["Id"], "inner")
    return joined.select("answer_id", "ParentId", "answer_date", "question_date")


def answers_before_question(spark: SparkSession, folder: str) -> DataFrame:
    """Answers dated before the question they answer (cleaned dates; the earliest date of a repeated question)."""
    dated = _answer_and_question_dates(spark, folder)
    return dated.where(F.col("answer_date") < F.col("question_date"))


def late_answers(spark: SparkSession, folder: str, days: int = 365) -> DataFrame:
    """Answers dated more than ``days`` days after their question, with how many days late."""
    dated = _answer_and_question_dates(spark, folder)
    late = dated.withColumn("days_after", F.datediff("answer_date", "question_date"))
    return late.where(F.col("days_after") > days)


# Reference SQL (DuckDB) stating what each job returns, written the direct way
# (plain joins and groupings over the raw tables) as an independent check.

DATE_SQL = "CAST(try_strptime(NULLIF(regexp_extract({c}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:[T ]|$)', 1), ''), '%Y-%m-%d') AS DATE)"
_OWNER_SQL = (
    "CASE WHEN {c} = 'NA' THEN NULL WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim({c}) AS INTEGER) END"
)

CLEAN_QUESTIONS_SQL = f"""
SELECT Id, {_OWNER_SQL.format(c='OwnerUserId')} AS OwnerUserId,
       {DATE_SQL.format(c='CreationDate')} AS CreationDate,
       {DATE_SQL.format(c='ClosedDate')} AS ClosedDate, Score, Title, Body
FROM questions
"""

CLEAN_ANSWERS_SQL = f"""
SELECT Id, {_OWNER_SQL.format(c='OwnerUserId')} AS OwnerUserId,
       {DATE_SQL.format(c='CreationDate')} AS CreationDate, ParentId, Score, Body
FROM answers
"""

SENTINEL_TO_NULL_SQL = """
SELECT Id, NULLIF(OwnerUserId, 'NA') AS OwnerUserId, CreationDate,
       NULLIF(ClosedDate, 'NA') AS ClosedDate, Score, Title, Body
FROM questions
"""

ANSWERS_PER_QUESTION_SQL = """
SELECT q.Id, CAST(count(*) AS BIGINT) AS number_of_answers
FROM questions q LEFT JOIN answers a ON q.Id = a.ParentId
GROUP BY q.Id
"""

ANSWER_COUNT_MATCHES_SQL = """
SELECT q.Id, CAST(count(a.ParentId) AS BIGINT) AS number_of_answers
FROM questions q LEFT JOIN answers a ON q.Id = a.ParentId
GROUP BY q.Id
"""

PREVIEW_ANSWER_COUNTS_SQL = ANSWERS_PER_QUESTION_SQL + " ORDER BY q.Id NULLS FIRST LIMIT 20"

QUESTION_ANSWER_JOIN_SQL = """
SELECT q.Id, a.Id AS answer_id, a.ParentId
FROM questions q LEFT JOIN answers a ON q.Id = a.ParentId
"""

UNANSWERED_QUESTIONS_SQL = """
SELECT DISTINCT q.Id FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM answers a WHERE a.ParentId = q.Id)
"""

ORPHAN_ANSWERS_SQL = """
SELECT a.Id, a.ParentId FROM answers a
WHERE a.ParentId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM questions q WHERE q.Id = a.ParentId)
"""

_PER_QUESTION_SQL = """
SELECT d.Id, count(a.ParentId) AS n
FROM (SELECT DISTINCT Id FROM questions) d LEFT JOIN answers a ON d.Id = a.ParentId
GROUP BY d.Id
"""

ANSWER_COUNT_HISTOGRAM_SQL = f"""
SELECT CAST(n AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS questions
FROM ({_PER_QUESTION_SQL}) GROUP BY n
"""

MOST_ANSWERED_QUESTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, Id) AS INTEGER) AS rank, Id, CAST(n AS BIGINT) AS answers
FROM ({_PER_QUESTION_SQL}) ORDER BY n DESC, Id LIMIT 10
"""

APPROX_DISTINCT_ANSWERERS_SQL = f"""
SELECT ParentId, CAST(count(DISTINCT {_OWNER_SQL.format(c='OwnerUserId')}) AS BIGINT) AS answerers
FROM answers WHERE ParentId IS NOT NULL GROUP BY ParentId
"""

ANSWERS_PER_OWNER_SQL = f"""
SELECT {_OWNER_SQL.format(c='OwnerUserId')} AS OwnerUserId, CAST(count(*) AS BIGINT) AS answers
FROM answers GROUP BY 1
"""

DUPLICATE_QUESTION_IDS_SQL = """
SELECT Id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (OwnerUserId, CreationDate, ClosedDate, Score, Title, Body)) = 1 AS identical
FROM questions GROUP BY Id HAVING count(*) > 1
"""

DATE_PARSE_FAILURES_SQL = f"""
WITH cells AS (
  SELECT 'questions' AS table_name, Id, 'CreationDate' AS column_name, CreationDate AS raw_text FROM questions
  UNION ALL SELECT 'questions', Id, 'ClosedDate', ClosedDate FROM questions
  UNION ALL SELECT 'answers', Id, 'CreationDate', CreationDate FROM answers)
SELECT * FROM cells
WHERE raw_text IS NOT NULL AND raw_text <> 'NA' AND {DATE_SQL.format(c='raw_text')} IS NULL
"""

QUESTION_WEEKDAY_SQL = f"""
SELECT Id, lower(dayname(d)) AS weekday_name, CAST(isodow(d) - 1 AS INTEGER) AS weekday_index
FROM (SELECT Id, {DATE_SQL.format(c='CreationDate')} AS d FROM questions)
"""

ANSWER_COUNTS_BY_WEEKDAY_SQL = f"""
SELECT lower(dayname({DATE_SQL.format(c='CreationDate')})) AS weekday_name, CAST(count(*) AS BIGINT) AS answers
FROM answers GROUP BY 1
"""

DUPLICATE_ANSWER_IDS_SQL = """
SELECT Id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (OwnerUserId, CreationDate, ParentId, Score, Body)) = 1 AS identical
FROM answers GROUP BY Id HAVING count(*) > 1
"""

ANSWERS_BEFORE_QUESTION_SQL = f"""
WITH q AS (SELECT Id, min({DATE_SQL.format(c='CreationDate')}) AS question_date FROM questions GROUP BY Id),
a AS (SELECT Id AS answer_id, ParentId, {DATE_SQL.format(c='CreationDate')} AS answer_date FROM answers)
SELECT a.answer_id, a.ParentId, a.answer_date, q.question_date
FROM a JOIN q ON a.ParentId = q.Id WHERE a.answer_date < q.question_date
"""

ANSWER_COUNTS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {DATE_SQL.format(c='CreationDate')}) AS DATE) AS month, CAST(count(*) AS BIGINT) AS answers
FROM answers GROUP BY 1
"""

LATE_ANSWERS_SQL = f"""
WITH q AS (SELECT Id, min({DATE_SQL.format(c='CreationDate')}) AS question_date FROM questions GROUP BY Id),
a AS (SELECT Id AS answer_id, ParentId, {DATE_SQL.format(c='CreationDate')} AS answer_date FROM answers)
SELECT a.answer_id, a.ParentId, a.answer_date, q.question_date,
       CAST(a.answer_date - q.question_date AS INTEGER) AS days_after
FROM a JOIN q ON a.ParentId = q.Id WHERE a.answer_date - q.question_date > 365
"""

FIRST_ANSWER_LATENCY_SQL = f"""
WITH q AS (SELECT Id, min({DATE_SQL.format(c='CreationDate')}) AS question_date FROM questions GROUP BY Id),
a AS (SELECT ParentId, min({DATE_SQL.format(c='CreationDate')}) AS first_answer_date
      FROM answers WHERE ParentId IS NOT NULL GROUP BY ParentId)
SELECT q.Id, q.question_date, a.first_answer_date,
       CAST(a.first_answer_date - q.question_date AS INTEGER) AS days_to_first_answer
FROM q LEFT JOIN a ON q.Id = a.ParentId
"""

OWNER_ACTIVITY_SQL = f"""
SELECT owner AS OwnerUserId, CAST(sum(q) AS BIGINT) AS questions, CAST(sum(a) AS BIGINT) AS answers
FROM (SELECT {_OWNER_SQL.format(c='OwnerUserId')} AS owner, 1 AS q, 0 AS a FROM questions
      UNION ALL SELECT {_OWNER_SQL.format(c='OwnerUserId')}, 0, 1 FROM answers)
GROUP BY owner
"""
