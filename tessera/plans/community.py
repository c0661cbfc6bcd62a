"""Jobs that look at the site as a whole: who its experts are, and which answered question helps an asker at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import clean_answers, clean_questions
from tessera.operators.joins import child_keys
from tessera.plans.qa import CLEAN_ANSWERS_SQL as _ANSWERS_SQL
from tessera.plans.qa import CLEAN_QUESTIONS_SQL as _QUESTIONS_SQL
from tessera.session import materialize, read_table, run_dir

DAMPING = 0.85
_STEPS = 4  # between two stored results, so that plans stay small


def answer_links(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """(asker, answerer, links): how often each author answered a question of another.

    Repeated question or answer rows count once. Both sides are reduced to
    different rows before they meet, so copies never multiply.
    """
    asked = questions.where("OwnerUserId IS NOT NULL").select("Id", F.col("OwnerUserId").alias("asker")).distinct()
    given = answers.where("OwnerUserId IS NOT NULL AND ParentId IS NOT NULL").select(
        "ParentId", F.col("Id").alias("answer_id"), F.col("OwnerUserId").alias("answerer")
    ).distinct()
    met = asked.join(given, F.col("Id") == F.col("ParentId")).where("asker <> answerer")
    return met.groupBy("asker", "answerer").agg(F.count(F.lit(1)).alias("links"))


def page_rank(links: DataFrame, source: str, target: str, weight: str, damping: float = DAMPING, tolerance: float = 1e-5) -> DataFrame:
    """(node, rank): weighted PageRank of the nodes of a stored table of links; ranks add up to 1.

    Nodes without outgoing links share their rank evenly among all nodes. That
    only scales all ranks by the same factor, so it is left out of the rounds and
    restored by the division at the end. Values only grow from round to round;
    the job ends when none of them grew by more than ``tolerance`` of itself.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "page-rank")
    totals = links.groupBy(F.col(source).alias("_source")).agg(F.sum(weight).alias("_total"))
    shares = links.join(totals, F.col(source) == F.col("_source")).select(
        F.col(source).alias("source"), F.col(target).alias("target"), (damping * F.col(weight) / F.col("_total")).alias("share")
    )
    shares = materialize(shares, f"{folder}/shares")
    nodes = shares.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    ranks = materialize(nodes.select("node", F.lit(1.0).alias("rank"), F.lit(0.0).alias("before")), f"{folder}/0")
    number = 0
    while ranks.where(F.col("rank") - F.col("before") > tolerance * F.col("rank")).limit(1).count():
        for _ in range(_STEPS):
            known = ranks.select("node", F.col("rank").alias("before"))
            given = shares.join(known, F.col("source") == F.col("node")).groupBy("target").agg(F.sum(F.col("share") * F.col("before")).alias("given"))
            ranks = known.join(given, F.col("node") == F.col("target"), "left").select("node", (1 + F.coalesce("given", F.lit(0.0))).alias("rank"), "before")
        number += 1
        ranks = materialize(ranks, f"{folder}/{number}")
    whole = ranks.agg(F.sum("rank").alias("_whole"))
    return ranks.join(F.broadcast(whole)).select("node", (F.col("rank") / F.col("_whole")).alias("rank"))


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Authors ranked by whose questions they answer: answering an influential author counts for more.

    Every author who answered someone else, or was answered by someone else,
    has a row. Influence adds up to 1.
    """
    links = answer_links(clean_questions(read_table(spark, folder, "questions")), clean_answers(read_table(spark, folder, "answers")))
    links = materialize(links, run_dir(spark, "answer-links"))
    ranks = page_rank(links, "asker", "answerer", "links")
    return ranks.select(F.col("node").alias("author"), F.col("rank").alias("influence"))


_WORDS = r"[\p{L}\p{M}\p{Nd}]+"


def weighted_titles(questions: DataFrame) -> DataFrame:
    """(Id, words, weights, rest, total): numbers of the different words of each question's titles, the rarest first.

    A word's weight is the logarithm of how many questions there are for each
    one that has it; ``rest`` is the weight of a word and those after it.
    Questions without words are left out.
    """
    found = questions.select("Id", F.explode(F.regexp_extract_all(F.lower("Title"), F.lit(_WORDS), F.lit(0))).alias("word")).distinct()
    folder = run_dir(questions.sparkSession, "title-words")
    found = materialize(found, f"{folder}/found")
    number = questions.select("Id").distinct().agg(F.count(F.lit(1)).alias("_number"))
    common = found.groupBy(F.col("word").alias("_word")).agg(F.count(F.lit(1)).alias("_with")).join(F.broadcast(number))
    common = common.select("_word", F.ln(F.col("_number") / F.col("_with")).alias("weight"), F.monotonically_increasing_id().alias("word_id"))
    common = materialize(common, f"{folder}/words")
    weighed = found.join(common, F.col("word") == F.col("_word")).groupBy("Id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("weight")).alias("minus"), "word_id", "weight"))).alias("_words")
    )
    weighed = weighed.select("Id", F.col("_words.word_id").alias("words"), F.col("_words.weight").alias("weights"))
    after = lambda _, at: F.aggregate(F.slice("weights", at + 1, F.size("weights")), F.lit(0.0), lambda total, w: total + w)
    return weighed.withColumn("rest", F.transform("weights", after)).withColumn("total", F.col("rest")[0])


def _by_pair(sets: DataFrame) -> DataFrame:
    """A row for each two words of a set; ``reach`` is the weight of the first, the second and all after the second."""
    def pairs(word: Column, at: Column) -> Column:
        later = F.slice("words", at + 2, F.size("words"))
        return F.transform(later, lambda other, n: F.struct(
            word.alias("word"), other.alias("other"), (F.get("weights", at) + F.get("rest", at + n + 1)).alias("reach")))

    return sets.select("*", F.inline(F.flatten(F.transform("words", pairs)))).drop("rest")


def _lightest(rows: DataFrame, *keys: str) -> DataFrame:
    """Without the rows for which another of the same keys has a lower ``related_id`` and no larger ``total``."""
    before = Window.partitionBy(*keys).orderBy("total", "related_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_lower", F.min("related_id").over(before)).where("_lower IS NULL OR related_id < _lower").drop("_lower")


def most_similar(asked: DataFrame, known: DataFrame, tries: int = 3) -> DataFrame:
    """Per row of ``asked``: ``related_id``, the row of ``known`` whose words overlap most, and the ``similarity``.

    Both are as from ``weighted_titles``. The similarity is the weight of the
    shared words over that of all words of both, rounded to 9 digits; ties go to
    the lower Id, and rows without any have no result.

    Of rows that share one word only, the lightest is the most similar, so each
    word needs few rows. All others share two words. Each row first meets up to
    ``tries`` others for each two of its words, which gives a similarity to beat.
    After that, only rows are compared that could still reach it if they shared
    all words after the two, so common words are hardly ever compared.
    """
    spark, folder = asked.sparkSession, run_dir(asked.sparkSession, "similar")
    # Equal sets of words are compared once, whoever uses them.
    known = materialize(known.groupBy("words", "weights", "rest", "total").agg(F.min("Id").alias("related_id")), f"{folder}/known")
    sets = asked.where("total > 0").select("words", "weights", "rest", "total").distinct()
    sets = materialize(sets.withColumn("set", F.monotonically_increasing_id()), f"{folder}/sets")

    both = F.col("a.total") + F.col("b.total")

    def best(rows: DataFrame, similarity: Column) -> DataFrame:
        rows = rows.select("a.set", F.struct((-similarity).alias("minus"), "b.related_id").alias("best"))
        return rows.groupBy("set").agg(F.min("best").alias("best"))

    def with_floor(found: DataFrame, name: str) -> DataFrame:
        # Rounding may have raised the similarity a little.
        floors = found.select(F.col("set").alias("_set"), (-F.col("best.minus") - 1e-8).alias("floor"))
        return materialize(sets.join(floors, F.col("set") == F.col("_set")).drop("_set"), f"{folder}/{name}")

    # A common word's rows are first thinned in many groups.
    held = known.select(F.explode("words").alias("word"), "total", "related_id", F.pmod(F.xxhash64("related_id"), F.lit(256)).alias("_group"))
    light = _lightest(_lightest(held, "word", "_group").drop("_group"), "word").alias("b")
    sought = sets.select("set", "total", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("weights").alias("weight")))).alias("a")
    one = materialize(best(sought.join(light, F.col("a.word") == F.col("b.word")), F.round(F.col("a.weight") / (both - F.col("a.weight")), 9)), f"{folder}/one-word")

    weight_of = lambda word: F.get("a.weights", F.array_position("a.words", word).cast("int") - 1)
    shared = F.aggregate(F.array_intersect("a.words", "b.words"), F.lit(0.0), lambda total, word: total + weight_of(word))
    most = F.least("a.reach", "b.reach")
    # Words are compared only where the two could reach the floor.
    similarity = F.when(most >= F.col("a.floor") * (both - most), F.round(shared / (both - shared), 9))

    def better(found: DataFrame, held: DataFrame, name: str) -> DataFrame:
        """``found`` with the better ones among ``held``."""
        sought = _by_pair(with_floor(found, f"{name}-floors")).where("reach >= floor * total").alias("a")
        met = sought.join(held.alias("b"), (F.col("a.word") == F.col("b.word")) & (F.col("a.other") == F.col("b.other")))
        more = best(met.where(similarity >= F.col("a.floor")), similarity)
        return materialize(found.unionByName(more).groupBy("set").agg(F.min("best").alias("best")), f"{folder}/{name}")

    held = _by_pair(known).drop("weights")
    nearest = Window.partitionBy("word", "other").orderBy("total", "related_id")
    some = held.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= tries)
    found = better(better(one, some, "first"), held, "all")
    found = found.where("best.minus < 0").withColumnRenamed("set", "_set")
    named = sets.join(found, F.col("set") == F.col("_set")).select(F.col("words").alias("_words"), "best")
    return asked.join(named, F.col("words") == F.col("_words")).select("Id", "best.related_id", (-F.col("best.minus")).alias("similarity"))


def related_answered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """For each unanswered question, the answered one whose titles are most alike.

    Words are runs of letters and digits of any script, in lower case; rare
    words weigh more. Questions that share no telling word with an answered one have no row.
    """
    titles = materialize(weighted_titles(read_table(spark, folder, "questions")), run_dir(spark, "titles"))
    answered = materialize(child_keys(read_table(spark, folder, "answers")), run_dir(spark, "answered"))
    on = F.col("Id") == F.col("ParentId")
    return most_similar(titles.join(answered, on, "left_anti"), titles.join(answered, on, "left_semi"))


def author_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many authors who first posted in a month still post any number of months later.

    One row per first month and number of months after it in which someone
    came back: the authors who asked or answered then, all who began in that
    month, and their share. Posts without a readable author or date are left out.
    """
    posts = [clean(read_table(spark, folder, name)).select("OwnerUserId", F.trunc("CreationDate", "month").alias("month"))
             for name, clean in (("questions", clean_questions), ("answers", clean_answers))]
    # An author has one value per calendar month at most, however much they write.
    authors = posts[0].unionByName(posts[1]).dropna().groupBy("OwnerUserId").agg(F.collect_set("month").alias("months"))
    began = F.array_min("months")
    active = authors.select(began.alias("first_month"), F.explode("months").alias("month"))
    after = F.months_between("month", "first_month").cast("int").alias("months_after")
    counts = active.groupBy("first_month", after).agg(F.count(F.lit(1)).alias("authors"))
    # In the first month itself everyone was active.
    counts = counts.withColumn("began", F.max("authors").over(Window.partitionBy("first_month")))
    return counts.withColumn("share", F.col("authors") / F.col("began"))


# Reference SQL (DuckDB): every pair of questions compared.

RELATED_ANSWERED_QUESTIONS_SQL = r"""
WITH w AS (SELECT DISTINCT Id, unnest(regexp_extract_all(lower(Title), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM questions),
weights AS (SELECT word, ln((SELECT count(DISTINCT Id) FROM questions) / count(*)) AS weight FROM w GROUP BY word),
t AS (SELECT Id, word, weight, Id IN (SELECT ParentId FROM answers WHERE ParentId IS NOT NULL) AS answered FROM w JOIN weights USING (word)),
totals AS (SELECT Id, sum(weight) AS total FROM t GROUP BY Id),
pairs AS (SELECT a.Id, b.Id AS related_id, sum(a.weight) AS shared
          FROM t a JOIN t b ON a.word = b.word AND NOT a.answered AND b.answered GROUP BY ALL)
SELECT p.Id, related_id, round(shared / (x.total + y.total - shared), 9) AS similarity
FROM pairs p JOIN totals x ON x.Id = p.Id JOIN totals y ON y.Id = related_id
WHERE shared > 0 AND round(shared / (x.total + y.total - shared), 9) > 0
QUALIFY row_number() OVER (PARTITION BY p.Id ORDER BY similarity DESC, related_id) = 1
"""

AUTHOR_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT OwnerUserId AS author, date_trunc('month', CreationDate) AS month
           FROM (SELECT OwnerUserId, CreationDate FROM ({_QUESTIONS_SQL}) UNION ALL SELECT OwnerUserId, CreationDate FROM ({_ANSWERS_SQL}))
           WHERE OwnerUserId IS NOT NULL AND CreationDate IS NOT NULL),
f AS (SELECT author, min(month) AS first FROM p GROUP BY author),
b AS (SELECT first, count(*) AS began FROM f GROUP BY first)
SELECT CAST(first AS DATE) AS first_month,
       CAST(12 * (year(month) - year(first)) + month(month) - month(first) AS INTEGER) AS months_after, count(*) AS authors,
       began, count(*) / began AS share
FROM p JOIN f USING (author) JOIN b USING (first) GROUP BY 1, 2, began
"""
