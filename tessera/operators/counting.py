"""Counting related rows, such as answers per question.

Children are always counted per key *before* any join: the partial hash
aggregate collapses a heavily answered question to one row per map task, so
a key holding a third of all answers never lands in one task, and the join
that follows sees one row per key on each side. Both aggregates are hash
partitioned on the key, so the join needs no further exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNT_MODES = ("rows", "matches")


def children_per_key(children: DataFrame, child_key: str = "ParentId", name: str = "n") -> DataFrame:
    """Rows per non-null ``child_key``: one row per key value with its count ``name``."""
    return (
        children.where(F.col(child_key).isNotNull())
        .groupBy(child_key)
        .agg(F.count(F.lit(1)).alias(name))
    )


def count_children(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str = "Id",
    child_key: str = "ParentId",
    count: str = "rows",
    name: str = "number_of_answers",
) -> DataFrame:
    """Count children per parent key, one row per distinct parent key.

    ``count="rows"`` counts the rows a left outer join of parents to children
    yields per key, as a plain ``join(...).groupBy(key).count()`` would: a
    parent with no child counts 1 (its null-padded row), so no answer and one
    answer look alike, and a key present k times with m children gives k*m.
    ``count="matches"`` is the true number of children times k, 0 when none.
    Null or unmatched child keys are ignored; repeated child rows each count.
    """
    if count not in COUNT_MODES:
        raise ValueError(f"count must be one of {COUNT_MODES}")
    k = parents.groupBy(parent_key).agg(F.count(F.lit(1)).alias("_k"))
    m = children_per_key(children, child_key, "_m")
    joined = k.join(m, k[parent_key] == m[child_key], "left")
    fallback = F.col("_k") if count == "rows" else F.lit(0).cast("bigint")
    total = F.coalesce(F.col("_k") * F.col("_m"), fallback)
    return joined.select(k[parent_key].alias(parent_key), total.alias(name))


def children_per_distinct_parent(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str = "Id",
    child_key: str = "ParentId",
    name: str = "n",
) -> DataFrame:
    """Children per distinct parent key, 0 when none; repeated parent rows do not multiply."""
    keys = parents.select(parent_key).distinct()
    m = children_per_key(children, child_key, "_m")
    joined = keys.join(m, keys[parent_key] == m[child_key], "left")
    return joined.select(
        keys[parent_key].alias(parent_key),
        F.coalesce(F.col("_m"), F.lit(0).cast("bigint")).alias(name),
    )


def count_histogram(per_key: DataFrame, value: str = "n", name: str = "questions") -> DataFrame:
    """How many keys have each count ``value``."""
    return per_key.groupBy(value).agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int = 20, order_by: Sequence = ()) -> DataFrame:
    """The first ``n`` rows: the lowest by ``order_by`` when given (a per-task top-n, no full sort), else any ``n``."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def top_by_count(per_key: DataFrame, key: str, value: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with the largest ``value``, ties broken by the smaller key, ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    merge of n rows per task, never a full sort; the ranking window then runs
    over at most ``n`` rows.
    """
    top = per_key.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    order = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), key, value)


def approx_quantiles(
    per_key: DataFrame,
    value: str = "n",
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
    name: str = "answers",
) -> DataFrame:
    """Approximate quantiles of ``value`` in one pass: one row per probability ``p``.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is
    at most ``1/accuracy`` of the row count, and every result is a value
    present in the data.
    """
    probs = [float(p) for p in probabilities]
    sketch = per_key.agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("v"))
    return sketch.select(F.inline(pairs)).select(
        F.col("p").alias("p"), F.col("v").cast("bigint").alias(name)
    )


def distinct_per_key(
    rows: DataFrame,
    key: str,
    value: str,
    name: str,
    method: str = "exact",
    rsd: float = 0.02,
) -> DataFrame:
    """Distinct non-null ``value`` per non-null ``key``.

    ``method="exact"`` first reduces to distinct (key, value) pairs, hashed on
    both columns so a hot key spreads over many tasks, then counts pairs per
    key with a partial aggregate: two shuffles, no per-key buffers. ``method="hll"`` uses HyperLogLog++ with
    relative error ``rsd`` in one aggregation; its fixed per-key sketch only
    pays off when keys have many distinct values.
    """
    keyed = rows.where(F.col(key).isNotNull())
    if method == "hll":
        return keyed.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(name))
    if method != "exact":
        raise ValueError("method must be 'exact' or 'hll'")
    # Null values stay in the pairs so that a key whose values are all null
    # still gets its row; count() then skips them.
    pairs = keyed.select(key, value).distinct()
    return pairs.groupBy(key).agg(F.count(value).alias(name))


def count_by(df: DataFrame, by: str, name: str) -> DataFrame:
    """Rows per value of ``by``, nulls forming their own group."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias(name))
