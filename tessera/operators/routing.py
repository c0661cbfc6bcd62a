"""Routing rows by a condition, handing one value to many rows, and merging branches.

A scheduler routes whole tasks; here the same conditions route rows, so a
rerun over the same rows always gives the same routes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import weekday_name

WEEKDAY_ROUTE_PREFIX = "task_for_"


def weekday_route(c: str | Column, prefix: str = WEEKDAY_ROUTE_PREFIX) -> Column:
    """``prefix`` plus the lower-case weekday name of the written date; null for a null date."""
    return F.concat(F.lit(prefix), weekday_name(c))


def route(conditions: Sequence[tuple[Column, str]], default: str) -> Column:
    """Name of the first route whose condition holds, else ``default`` (also for null conditions)."""
    expr = None
    for cond, name in conditions:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def split_routes(df: DataFrame, route_col: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """One DataFrame per route name, each filtered from ``df`` (no extra scan is cached)."""
    return {name: df.where(F.col(route_col) == F.lit(name)) for name in names}


def with_scalar(df: DataFrame, name: str, published: DataFrame) -> DataFrame:
    """Add column ``name`` holding the single value of the one-column table ``published``.

    The value travels as a scalar subquery: no rows give null, and two or
    more rows make the query fail instead of picking one.
    """
    if len(published.columns) != 1:
        raise ValueError("the published table must have exactly one column")
    return df.withColumn(name, published.scalar())


def merge_branches(branches: Sequence[DataFrame]) -> DataFrame:
    """Union of the branches by column name, keeping repeats; no branch at all is an error."""
    branches = list(branches)
    if not branches:
        raise ValueError("no branch ran, so there is nothing to merge")
    merged = branches[0]
    for other in branches[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    return merged


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Return ``df`` after checking, with a one-row probe, that it has at least one row."""
    if df.isEmpty():
        raise ValueError(f"{what} produced no rows")
    return df
