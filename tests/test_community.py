"""Author influence against an exact solution, and related questions on small titles."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.cleaning import clean_answers, clean_questions
from tessera.plans import community


def _exact(links):
    nodes = sorted({x for pair in links for x in pair})
    at = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    moves = np.zeros((n, n))
    for (source, target), weight in links.items():
        moves[at[target], at[source]] += weight
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def _assert_close(found, expected):
    assert found.keys() == expected.keys()
    assert all(abs(found[k] / expected[k] - 1) < 1e-3 for k in expected)
    assert abs(sum(found.values()) - 1) < 1e-9


@pytest.mark.parametrize("scale", ["sf", "odd"])
def test_influence_matches_the_exact_solution(spark, request, scale):
    folder = request.getfixturevalue(scale)
    asked = {(r.Id, r.OwnerUserId) for r in clean_questions(spark.read.parquet(f"{folder}/questions.parquet")).select("Id", "OwnerUserId").collect()}
    given = {(r.ParentId, r.Id, r.OwnerUserId) for r in clean_answers(spark.read.parquet(f"{folder}/answers.parquet")).select("ParentId", "Id", "OwnerUserId").collect()}
    askers = {}
    for question, asker in asked:
        askers.setdefault(question, []).append(asker)
    links = Counter((a, b) for question, _, b in given if b is not None for a in askers.get(question, []) if a is not None and a != b)
    rows = community.author_influence(spark, folder).collect()
    _assert_close({r["author"]: r["influence"] for r in rows}, _exact(links))


def test_rank_of_a_closed_circle_and_a_sink(spark, scratch):
    links = {(1, 2): 1, (2, 1): 5, (3, 1): 2, (3, 4): 2}
    table = spark.createDataFrame([(*pair, weight) for pair, weight in links.items()], "a int, b int, n int")
    table.write.parquet(f"{scratch}/links")
    ranks = community.page_rank(spark.read.parquet(f"{scratch}/links"), "a", "b", "n")
    _assert_close({r["node"]: r["rank"] for r in ranks.collect()}, _exact(links))


def test_nobody_answers_anybody(spark, scratch):
    spark.createDataFrame([], "a int, b int, n int").write.parquet(f"{scratch}/links")
    assert community.page_rank(spark.read.parquet(f"{scratch}/links"), "a", "b", "n").collect() == []


def test_titles_meet_by_their_rare_words(spark):
    titles = ["The red Fox", "fox, RED: the", "the blue fox", "the end", None, "  ", "été 2020", "Été"]
    rows = community.weighted_titles(spark.createDataFrame(list(enumerate(titles)), "Id long, Title string"))
    known = rows.where("Id IN (1, 2, 7)")
    found = {r["Id"]: (r["related_id"], r["similarity"]) for r in community.most_similar(rows.where("Id IN (0, 3, 6)"), known, tries=1).collect()}
    assert found[0] == (1, 1.0) and found[6][0] == 7 and found[3][0] == 1


@pytest.mark.parametrize("tries", [1, 3])
def test_few_first_tries_still_find_the_best(spark, odd, tries):
    titles = community.weighted_titles(spark.read.parquet(f"{odd}/questions.parquet")).cache()
    asked, known = titles.where(F.col("Id") % 4 == 0), titles.where(F.col("Id") % 4 != 0)
    assert sorted(community.most_similar(asked, known, tries).collect()) == sorted(community.most_similar(asked, known, 5000).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_few_words_in_many_titles_match_every_pair_compared(spark, seed):
    pick = random.Random(seed)
    words = {i: frozenset(f"w{min(pick.randrange(12), pick.randrange(12))}" for _ in range(pick.randrange(6))) for i in range(300)}
    rows = community.weighted_titles(spark.createDataFrame([(i, " ".join(w)) for i, w in words.items()], "Id long, Title string")).cache()
    have = Counter(word for title in words.values() for word in title)
    weight = lambda title: sum(math.log(len(words) / have[word]) for word in title)
    alike = lambda a, b: round(weight(words[a] & words[b]) / weight(words[a] | words[b]), 9) if words[a] & words[b] else 0
    best = {a: min((-alike(a, b), b) for b in words if b % 3) for a in words if a % 3 == 0}
    found = community.most_similar(rows.where("Id % 3 = 0"), rows.where("Id % 3 <> 0"), tries=1).collect()
    assert {r["Id"]: (-r["similarity"], r["related_id"]) for r in found} == {a: b for a, b in best.items() if b[0] < 0}


def test_a_word_in_many_titles_needs_few_of_them(spark):
    rows = spark.range(20_000).selectExpr("1 AS word", "id AS related_id", "pmod(xxhash64(id), 5000) / 100 AS total")
    kept = sorted((r["total"], r["related_id"]) for r in community._lightest(rows, "word").collect())
    assert kept[0] == tuple(rows.selectExpr("min(struct(total, related_id)) AS m").first()["m"])
    assert kept[-1][1] == 0 and [i for _, i in kept] == sorted((i for _, i in kept), reverse=True) and len(kept) < 100


def test_authors_who_come_back_are_counted_by_month(spark, scratch):
    posts = lambda rows: spark.createDataFrame([(i, *r, None, 0, "", "", 1) for i, r in enumerate(rows)], "Id long, OwnerUserId string, CreationDate string, ClosedDate string, Score int, Title string, Body string, ParentId long")
    posts([("1", "2020-01-31"), ("2", "2020-01-01"), ("NA", "2020-01-01"), ("3", "no date")]).write.parquet(f"{scratch}/questions.parquet")
    posts([("1", "2020-02-01"), ("1", "2020-02-02"), (" 2", "2021-01-09"), ("3", "2020-02-29")]).write.parquet(f"{scratch}/answers.parquet")
    rows = sorted((str(r["first_month"]), *r[1:]) for r in community.author_retention(spark, scratch).collect())
    assert rows == [("2020-01-01", 0, 2, 2, 1.0), ("2020-01-01", 1, 1, 2, 0.5), ("2020-01-01", 12, 1, 2, 0.5), ("2020-02-01", 0, 1, 1, 1.0)]
