"""Answer counting, joins and reports on the hand-written questions and answers."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import counting, joins, quality

QUESTION_IDS = [1, 2, 3, 4, 4, 10, None]
ANSWER_PARENTS = [1, 1, 2, 4, 4, 4, 99, None]


def _tables(spark, qids=QUESTION_IDS, parents=ANSWER_PARENTS):
    q = spark.createDataFrame([(i,) for i in qids], "Id bigint")
    a = spark.createDataFrame([(100 + n, p) for n, p in enumerate(parents)], "Id bigint, ParentId bigint")
    return q, a


def test_joined_row_count_and_true_count(spark):
    q, a = _tables(spark)
    rows = {r.Id: r.number_of_answers for r in counting.count_children(q, a, count="rows").collect()}
    matches = {r.Id: r.number_of_answers for r in counting.count_children(q, a, count="matches").collect()}
    assert rows == {None: 1, 1: 2, 2: 1, 3: 1, 4: 6, 10: 1}
    assert matches == {None: 0, 1: 2, 2: 1, 3: 0, 4: 6, 10: 0}


def test_sorted_numerically_nulls_first(spark):
    q, a = _tables(spark)
    from pyspark.sql import functions as F

    ordered = counting.count_children(q, a).orderBy(F.col("Id").asc_nulls_first()).collect()
    assert [r.Id for r in ordered] == [None, 1, 2, 3, 4, 10]


def _brute_rows(qids, parents):
    out = {}
    for qid in qids:
        hits = sum(1 for p in parents if p is not None and qid is not None and p == qid)
        out[qid] = out.get(qid, 0) + max(hits, 1)
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=12),
    st.lists(st.one_of(st.none(), st.integers(0, 8)), max_size=25),
)
def test_count_matches_plain_join_semantics(spark, qids, parents):
    q, a = _tables(spark, qids, parents)
    got = {r.Id: r.number_of_answers for r in counting.count_children(q, a).collect()}
    assert got == _brute_rows(qids, parents)
    if len(set(qids)) == len(qids):
        true = {r.Id: r.number_of_answers for r in counting.count_children(q, a, count="matches").collect()}
        assert got == {k: max(v, 1) for k, v in true.items()}


def test_left_join_children_keeps_unanswered_drops_orphans(spark):
    q, a = _tables(spark)
    rows = joins.left_join_children(q, a, child_cols={"Id": "answer_id", "ParentId": "ParentId"}).collect()
    pairs = sorted(((r.Id, r.ParentId) for r in rows), key=str)
    assert pairs == sorted(
        [(None, None), (1, 1), (1, 1), (2, 2), (3, None), (4, 4), (4, 4), (4, 4), (4, 4), (4, 4), (4, 4), (10, None)],
        key=str,
    )


def test_orphans_and_unanswered(spark):
    q, a = _tables(spark)
    assert [r.ParentId for r in joins.orphan_children(q, a).collect()] == [99]
    assert sorted(r.Id for r in joins.childless_parents(q, a).collect() if r.Id is not None) == [3, 10]


def test_histogram_top_and_quantiles(spark):
    q, a = _tables(spark)
    per = counting.children_per_distinct_parent(q, a)
    hist = {r.n: r.questions for r in counting.count_histogram(per).collect()}
    assert hist == {0: 3, 1: 1, 2: 1, 3: 1}
    top = counting.top_by_count(per.where("Id is not null"), "Id", "n", 3).collect()
    assert [(r.rank, r.Id, r.n) for r in top] == [(1, 4, 3), (2, 1, 2), (3, 2, 1)]
    qs = {r.p: r.answers for r in counting.approx_quantiles(per).collect()}
    assert set(qs) == {0.5, 0.9, 0.99} and all(v in {0, 1, 2, 3} for v in qs.values())


def test_distinct_per_key_counts_only_present_values(spark):
    df = spark.createDataFrame(
        [(1, 7), (1, 7), (1, 8), (1, None), (2, None), (None, 5)], "ParentId bigint, owner int"
    )
    got = {r.ParentId: r.n for r in counting.distinct_per_key(df, "ParentId", "owner", "n").collect()}
    assert got == {1: 2, 2: 0}


def test_repeated_keys_tells_copies_from_conflicts(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, "a", "x"), (2, "b", "x"), (3, "c", "y"), (None, "n", None), (None, "m", None)],
        "Id bigint, t string, u string",
    )
    got = {r.Id: (r.copies, r.identical) for r in quality.repeated_keys(df, "Id").collect()}
    assert got == {1: (2, True), 2: (2, False), None: (2, False)}


def test_date_failures_report_raw_text(spark):
    df = spark.createDataFrame(
        [(1, "2020-01-01T00:00:00Z", "NA"), (2, "", "2016-02-30T00:00:00Z"), (3, None, "03/14/2017 09:26")],
        "Id bigint, c1 string, c2 string",
    )
    got = sorted((r.Id, r.column_name, r.raw_text) for r in quality.date_failures(df, "t", "Id", ["c1", "c2"]).collect())
    assert got == [(2, "c1", ""), (2, "c2", "2016-02-30T00:00:00Z"), (3, "c2", "03/14/2017 09:26")]


def test_preview_lowest_ids_or_any(spark):
    from pyspark.sql import functions as F

    q, a = _tables(spark)
    counts = counting.count_children(q, a)
    first = counting.preview(counts, 3, [F.col("Id").asc_nulls_first()]).collect()
    assert [r.Id for r in first] == [None, 1, 2]
    assert counting.preview(counts, 4).count() == 4
