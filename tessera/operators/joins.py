"""Joins of parent rows (questions) to child rows (answers) on a key.

A heavily answered question makes the child side skewed. Each join here is
written so that adaptive execution can split the hot key: inner joins and
semi joins accept a split of either side, whereas a left outer join could
only split its parent side. The outer join is therefore an inner join plus
the childless parents, which is the same multiset of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize, run_dir


def child_keys(children: DataFrame, child_key: str = "ParentId") -> DataFrame:
    """Distinct non-null child keys; the partial aggregate collapses hot keys per task."""
    return children.where(F.col(child_key).isNotNull()).select(child_key).distinct()


def left_join_children(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str = "Id",
    child_key: str = "ParentId",
    child_cols: dict[str, str] | None = None,
) -> DataFrame:
    """Left outer join of parents to children on ``parent_key = child_key``.

    Returns ``parent_key`` plus the child columns in ``child_cols`` (source
    name -> output name; by default the child key). Each parent row pairs with
    every matching child row; a parent with none gives one row of nulls;
    children with a null or unmatched key do not appear; repeats multiply.
    """
    child_cols = child_cols or {child_key: child_key}
    p = parents.select(F.col(parent_key).alias("_pk"))
    c = children.select(*[F.col(src).alias(dst) for src, dst in child_cols.items()], F.col(child_key).alias("_ck"))
    matched = p.join(c, p["_pk"] == c["_ck"], "inner").drop("_ck")
    lonely = p.join(child_keys(children, child_key), p["_pk"] == F.col(child_key), "left_anti")
    nulls = [F.lit(None).cast(dict(c.dtypes)[dst]).alias(dst) for dst in child_cols.values()]
    unmatched = lonely.select("_pk", *nulls)
    return matched.unionByName(unmatched).withColumnRenamed("_pk", parent_key)


def childless_parents(
    parents: DataFrame, children: DataFrame, parent_key: str = "Id", child_key: str = "ParentId"
) -> DataFrame:
    """Distinct parent keys that no child row points at."""
    keys = parents.select(parent_key).distinct()
    return keys.join(child_keys(children, child_key), keys[parent_key] == F.col(child_key), "left_anti")


def orphan_children(
    parents: DataFrame, children: DataFrame, parent_key: str = "Id", child_key: str = "ParentId"
) -> DataFrame:
    """Child rows whose non-null key matches no parent; repeated child rows each appear.

    The orphan keys are found first among the distinct child keys, a small
    set in practice, and stored. Their size is then known when the child rows
    meet them: they are broadcast, or else a hot key is split.
    """
    keys = parents.select(F.col(parent_key).alias("_pk")).distinct()
    orphan_keys = child_keys(children, child_key).join(keys, F.col(child_key) == keys["_pk"], "left_anti")
    orphan_keys = materialize(orphan_keys.select(F.col(child_key).alias("_ok")), run_dir(children.sparkSession, "orphan-keys"))
    return children.join(orphan_keys, children[child_key] == orphan_keys["_ok"], "left_semi")
