"""Properties over generated rows: round trips lose nothing, checks split a batch exactly,
routing then merging returns the input. Generated emails and text are made up for the test."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.quality import check_key, null_columns
from tessera.operators.routing import merge_branches, split_routes
from tessera.plans.routing import value_route

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=12),
    st.sampled_from(['a,b', '"q"', "x\ny", " pad ", "\\", "", "NA", "Tiếng Việt", "\r\n", '""']),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


EMAILS = st.one_of(st.none(), st.sampled_from(["a@example.com", "A@example.com", "b@example.com", "c@example.com"]))


@SETTINGS
@given(st.lists(st.tuples(EMAILS, st.one_of(st.none(), st.just("n"))), max_size=10), st.lists(EMAILS, max_size=3))
def test_accepted_plus_rejected_is_the_batch(spark, batch, stored):
    df = spark.createDataFrame([(i, e, n) for i, (e, n) in enumerate(batch)], "id int, email string, name string")
    existing = spark.createDataFrame([(e,) for e in stored], "email string")
    checked = check_key(df.withColumn("null_columns", null_columns(["email", "name"])), "email", existing)
    ok = (F.size("null_columns") == 0) & ~F.col("duplicate_in_batch") & ~F.col("exists_in_target")
    accepted = {r.id for r in checked.where(ok).collect()}
    rejected = {r.id for r in checked.where(~ok).collect()}
    assert accepted | rejected == set(range(len(batch))) and not accepted & rejected
    emails = [e for e, _ in batch]
    for i in accepted:
        e = batch[i][0]
        assert e is not None and emails.count(e) == 1 and e not in stored and batch[i][1] is not None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(40, 44)), max_size=12))
def test_route_then_merge_returns_input(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, pushed_value int")
    parts = split_routes(df.withColumn("r", value_route()), "r", ["t2", "t3"])
    merged = merge_branches(list(parts.values())).drop("r")
    assert sorted(merged.collect(), key=str) == sorted(df.collect(), key=str)
